CASE WHEN $real_date IS NULL THEN 'bad_date'
     WHEN NOT $machine_fits THEN 'bad_machine'
     WHEN NOT $known_shift THEN 'bad_shift'
     WHEN NOT $known_reason THEN 'bad_reason'
     WHEN $measure_missing THEN 'null_measure'
     ELSE 'loaded' END
