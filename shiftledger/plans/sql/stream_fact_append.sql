SELECT record_id,
       CASE WHEN date_key IS NULL THEN 'bad_date'
            WHEN machine_sk IS NULL THEN 'unknown_machine'
            WHEN shift_sk IS NULL THEN 'bad_shift'
            WHEN reason_sk IS NULL THEN 'bad_reason'
            WHEN $measure_missing THEN 'null_measure'
            ELSE 'appended' END AS outcome,
       date_key, machine_sk, shift_sk, reason_sk, $record_measures
FROM production_records JOIN ($fk_lookup) USING (record_id)
