(SELECT *, time_bucket(INTERVAL 8 HOURS, event_time, TIMESTAMP '2000-01-03 06:00') AS shift_start
 FROM (SELECT DISTINCT ON (signal_id) * FROM machine_signals)
 WHERE machine_id IS NOT NULL AND event_time IS NOT NULL)
