(1e2 * sum(run_time_min) / nullif(sum(planned_time_min), 0))
