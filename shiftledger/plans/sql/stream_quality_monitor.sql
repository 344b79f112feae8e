SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS records,
       count(*) FILTER (prod_date || machine_id || machine_name || machine_type || shift_name
                            || downtime_reason IS NULL
                        OR theoretical_max_output IS NULL OR $measure_missing) AS with_nulls,
       count(*) FILTER (NOT $plausible) AS out_of_range,
       count(*) FILTER (full_date IS NULL) AS bad_dates,
       count(*) FILTER (NOT labels_known) AS unknown_labels,
       count(*) FILTER (received_at::DATE - full_date >= 2) AS late_records
FROM (SELECT *, $known_shift AND $known_reason AS labels_known FROM $dated_records)
GROUP BY hour_start
