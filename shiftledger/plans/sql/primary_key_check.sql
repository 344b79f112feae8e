WITH row_keys(table_name, primary_key, natural_key) AS (
    SELECT 'dim_machine', machine_sk, machine_id FROM dim_machine
    UNION ALL SELECT 'dim_shift', shift_sk, shift_name FROM dim_shift
    UNION ALL SELECT 'dim_downtime_reason', reason_sk, reason_name FROM dim_downtime_reason
    UNION ALL SELECT 'dim_date', date_key, full_date::TEXT FROM dim_date
    UNION ALL SELECT 'fact_oee_daily', fact_sk, concat_ws(' ', date_key, machine_sk, shift_sk)
              FROM fact_oee_daily),
copies AS (
    SELECT table_name, if(grouping(primary_key) = 0, 'primary', 'natural') AS key_kind, count(*) AS n
    FROM row_keys
    GROUP BY GROUPING SETS ((table_name, primary_key), (table_name, natural_key)))
SELECT table_name, key_kind, row_count, count(*) FILTER (n > 1) AS repeated_keys,
       row_count - count(n) AS surplus_rows, coalesce(max(n), 0) AS most_copies,
       surplus_rows = 0 AS passed
FROM (SELECT *, unnest(['primary', 'natural']) AS key_kind FROM $star_sizes)
LEFT JOIN copies USING (table_name, key_kind)
GROUP BY table_name, key_kind, row_count
