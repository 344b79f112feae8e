WITH balances(rule_name, record_id, difference) AS (
    SELECT 'time_balance', record_id, planned_time_min::BIGINT - downtime_min - run_time_min
    FROM production_records
    UNION ALL
    SELECT 'unit_balance', record_id, good_units::BIGINT + defective_units - actual_output_units
    FROM production_records
    UNION ALL
    SELECT 'no_downtime_zero', record_id, downtime_min
    FROM production_records WHERE downtime_reason = 'No Downtime')
SELECT rule_name, count(difference) AS checked, count(record_id) - checked AS skipped,
       count(*) FILTER (difference <> 0) AS violations,
       min(record_id) FILTER (difference <> 0) AS first_record_id, violations = 0 AS passed
FROM (SELECT unnest(['time_balance', 'unit_balance', 'no_downtime_zero']) AS rule_name)
LEFT JOIN balances USING (rule_name)
GROUP BY rule_name
