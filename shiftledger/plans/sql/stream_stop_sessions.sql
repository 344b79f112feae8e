WITH stops AS (
    SELECT *, event_time - INTERVAL 20 MINUTES
              > lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time, signal_id) AS opens
    FROM $placed_signals
    WHERE run_state = 'STOPPED')
SELECT machine_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS signals,
       any_value(stop_reason ORDER BY event_time, signal_id) AS stop_reason
FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY machine_id ORDER BY event_time, signal_id) AS episode
      FROM stops)
GROUP BY machine_id, episode
