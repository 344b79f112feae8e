WITH misses(foreign_key, value, record_id) AS (
    SELECT 'date_key', prod_date, record_id FROM $dated_records WHERE full_date IS NULL
    UNION ALL
    SELECT 'machine_sk', machine_id, record_id FROM production_records WHERE machine_id IS NULL
    UNION ALL
    SELECT 'shift_sk', shift_name, record_id FROM production_records WHERE NOT $known_shift
    UNION ALL
    SELECT 'reason_sk', downtime_reason, record_id FROM production_records WHERE NOT $known_reason)
SELECT foreign_key, count(record_id) AS unresolved, count(record_id) - count(value) AS null_inputs,
       count(DISTINCT value) AS distinct_values, min(record_id) AS first_record_id,
       unresolved = 0 AS passed
FROM (SELECT unnest(['date_key', 'machine_sk', 'shift_sk', 'reason_sk']) AS foreign_key)
LEFT JOIN misses USING (foreign_key)
GROUP BY foreign_key
