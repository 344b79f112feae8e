(planned_time_min IS NULL OR run_time_min IS NULL OR downtime_min IS NULL
 OR actual_output_units IS NULL OR good_units IS NULL OR defective_units IS NULL)
