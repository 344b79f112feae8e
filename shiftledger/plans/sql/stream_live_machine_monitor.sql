SELECT machine_id, window_start, count(*) AS signals,
       count(*) FILTER (run_state = 'STOPPED') AS stopped_signals,
       coalesce(sum(good_units), 0)::BIGINT AS good_units,
       coalesce(sum(defective_units), 0)::BIGINT AS defective_units,
       1e2 * coalesce(sum(good_units), 0) / nullif(theoretical_max_output / 8, 0) AS live_oee_pct
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, event_time) - to_minutes(unnest([0, 30]))
                    AS window_start
      FROM $placed_signals)
LEFT JOIN dim_machine USING (machine_id)
GROUP BY machine_id, window_start, theoretical_max_output
