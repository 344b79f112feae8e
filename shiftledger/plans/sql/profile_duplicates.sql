SELECT 'duplicates' AS check_name, '*' AS column_name,
       count(*) - count(DISTINCT (prod_date, machine_id, shift_name)) AS n,
       NULL::DATE AS date_value, n = 0 AS passed
FROM production_records
