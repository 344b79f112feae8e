planned_time_min, run_time_min, downtime_min, actual_output, good_units, defective_units
