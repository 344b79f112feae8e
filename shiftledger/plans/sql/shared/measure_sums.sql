count(*) AS facts, sum(planned_time_min)::BIGINT AS planned_time_min,
sum(run_time_min)::BIGINT AS run_time_min, sum(downtime_min)::BIGINT AS downtime_min,
sum(actual_output)::BIGINT AS actual_output, sum(good_units)::BIGINT AS good_units,
sum(defective_units)::BIGINT AS defective_units
