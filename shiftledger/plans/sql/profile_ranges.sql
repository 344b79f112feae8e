WITH counts AS (
    SELECT count(*) FILTER (planned_time_min < 400 OR planned_time_min > 500) AS planned_time_min,
           count(*) FILTER (run_time_min < 0 OR run_time_min > 480) AS run_time_min,
           count(*) FILTER (downtime_min < 0 OR downtime_min > 480) AS downtime_min,
           count(*) FILTER (good_units < 0 OR good_units > 500) AS good_units,
           count(*) FILTER (defective_units < 0 OR defective_units > 500) AS defective_units
    FROM production_records)
SELECT 'out_of_range' AS check_name, column_name, n, NULL::DATE AS date_value, n = 0 AS passed
FROM counts UNPIVOT (n FOR column_name IN (COLUMNS(*)))
