SELECT machine_id, full_date, shift_name, signal_good_units, record_id,
       good_units AS reported_good_units,
       CASE WHEN record_id IS NULL THEN 'no_record'
            WHEN good_units = signal_good_units THEN 'equal' ELSE 'different' END AS status
FROM (SELECT machine_id, $shift_of_start, coalesce(sum(good_units), 0)::BIGINT AS signal_good_units
      FROM $placed_signals
      GROUP BY machine_id, shift_start)
LEFT JOIN (FROM $dated_records
           QUALIFY record_id = max(record_id) OVER (PARTITION BY full_date, machine_id, shift_name))
    USING (machine_id, full_date, shift_name)
