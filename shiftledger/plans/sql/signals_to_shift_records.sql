WITH held AS (
    SELECT *, least(event_time + INTERVAL 30 MINUTES,
                    lead(event_time, 1, event_time)
                        OVER (PARTITION BY machine_id ORDER BY event_time, signal_id)) AS held_until
    FROM $placed_signals),
pieces AS (
    SELECT *, event_time >= shift_start AS is_own,
           greatest(0, epoch_us(least(held_until, shift_start + INTERVAL 8 HOURS))
                       - epoch_us(greatest(event_time, shift_start))) / 1e6 AS seconds
    FROM (SELECT * REPLACE (unnest([shift_start, shift_start + INTERVAL 8 HOURS]) AS shift_start)
          FROM held))
SELECT machine_id, $shift_of_start,
       sum(if(run_state = 'RUNNING', seconds, 0)) AS run_seconds,
       sum(if(run_state = 'STOPPED', seconds, 0)) AS down_seconds,
       count(*) FILTER (is_own) AS signals,
       coalesce(sum(good_units) FILTER (is_own), 0)::BIGINT AS good_units,
       coalesce(sum(defective_units) FILTER (is_own), 0)::BIGINT AS defective_units
FROM pieces
WHERE is_own OR seconds > 0
GROUP BY machine_id, shift_start
