SELECT record_id, 'loaded' AS outcome, row_number() OVER (ORDER BY record_id) AS fact_sk,
       $date_key AS date_key, dense_rank() OVER (ORDER BY machine_id) AS machine_sk,
       shift_sk, reason_sk
FROM $loadable_records
JOIN dim_shift USING (shift_name)
JOIN dim_downtime_reason ON reason_name = downtime_reason
UNION ALL BY NAME
FROM (SELECT record_id, $load_outcome AS outcome FROM production_records) WHERE outcome <> 'loaded'
