WITH latest AS (
    SELECT record_id, $date_key AS date_key, machine_id, shift_sk, reason_sk, $record_measures
    FROM $loadable_records
    JOIN dim_shift USING (shift_name)
    JOIN dim_downtime_reason ON reason_name = downtime_reason
    QUALIFY record_id = max(record_id) OVER (PARTITION BY full_date, machine_id, shift_name)),
stored AS (FROM fact_oee_daily LEFT JOIN dim_machine USING (machine_sk))
SELECT coalesce(kept_sk, (SELECT coalesce(max(fact_sk), 0) FROM stored)
                         + row_number() OVER (PARTITION BY kept_sk IS NULL ORDER BY record_id))
           AS fact_sk,
       date_key, machine_id, shift_sk, reason_sk, $fact_measures,
       if(kept_sk IS NULL, 'inserted', 'updated') AS change_type
FROM latest
LEFT JOIN (SELECT date_key, machine_id, shift_sk, min(fact_sk) AS kept_sk FROM stored GROUP BY ALL)
    USING (date_key, machine_id, shift_sk)
UNION ALL
SELECT fact_sk, date_key, machine_id, shift_sk, reason_sk, $fact_measures, 'unchanged'
FROM stored ANTI JOIN latest USING (date_key, machine_id, shift_sk)
