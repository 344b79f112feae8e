SELECT record_id, $date_key AS date_key, machine_sk, shift_sk, reason_sk
FROM production_records
LEFT JOIN dim_machine USING (machine_id)
LEFT JOIN dim_shift USING (shift_name)
LEFT JOIN dim_downtime_reason ON reason_name = downtime_reason
