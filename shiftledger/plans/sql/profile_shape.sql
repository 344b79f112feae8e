SELECT check_name, '*' AS column_name, n, NULL::DATE AS date_value, NULL::BOOLEAN AS passed
FROM (VALUES ('rows', (SELECT count(*) FROM production_records)), ('columns', 21)) t(check_name, n)
