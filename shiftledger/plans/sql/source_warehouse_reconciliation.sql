WITH latest AS (
    SELECT * FROM $dated_records
    WHERE machine_id IS NOT NULL AND $known_shift AND full_date IN (SELECT full_date FROM dim_date)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY full_date, machine_id, shift_name)),
stored AS (
    FROM $rated_facts
    JOIN dim_date USING (date_key)
    JOIN dim_shift USING (shift_sk)
    LEFT JOIN dim_downtime_reason USING (reason_sk))
SELECT full_date, machine_id, shift_name, record_id, count(fact_sk) AS stored_facts,
       count(*) FILTER (s.planned_time_min = r.planned_time_min AND s.run_time_min = r.run_time_min
                        AND s.downtime_min = r.downtime_min
                        AND s.actual_output = r.actual_output_units
                        AND s.good_units = r.good_units AND s.defective_units = r.defective_units
                        AND s.reason_name = r.downtime_reason) AS equal_facts,
       CASE stored_facts WHEN 0 THEN 'missing' WHEN equal_facts THEN 'equal' ELSE 'different' END
           AS status,
       (r.good_units - coalesce(sum(s.good_units), 0))::BIGINT AS good_units_change
FROM latest r LEFT JOIN stored s USING (full_date, machine_id, shift_name)
GROUP BY full_date, machine_id, shift_name, record_id, r.good_units
