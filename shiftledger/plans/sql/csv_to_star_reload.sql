WITH accepted AS (
    FROM (SELECT *, $load_outcome AS outcome FROM $csv_records)
    QUALIFY bool_and(outcome = 'loaded') OVER (PARTITION BY file_id))
SELECT row_number() OVER (ORDER BY file_id, row_no) AS fact_sk, $date_key AS date_key,
       dense_rank() OVER (ORDER BY machine_id) AS machine_sk, shift_sk, reason_sk,
       $record_measures, machine_id,
       first(theoretical_max_output) OVER (PARTITION BY machine_id ORDER BY file_id, row_no)
           AS theoretical_max_output
FROM accepted
JOIN dim_shift USING (shift_name)
JOIN dim_downtime_reason ON reason_name = downtime_reason
