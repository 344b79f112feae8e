WITH is_missing AS (
    SELECT COLUMNS(lambda name: name NOT IN ('record_id', 'received_at')
                                AND name NOT LIKE 'stated%') IS NULL,
           coalesce(isnan(COLUMNS('^stated_.*')), true)
    FROM production_records),
counts AS (SELECT coalesce(sum(COLUMNS(*)::INT), 0) FROM is_missing)
SELECT 'nulls' AS check_name, coalesce(name, '*') AS column_name, sum(missing)::BIGINT AS n,
       NULL::DATE AS date_value, n = 0 AS passed
FROM counts UNPIVOT (missing FOR name IN (COLUMNS(*)))
GROUP BY ROLLUP (name)
