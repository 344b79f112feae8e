prod_date, machine_id, machine_name, machine_type, theoretical_max_output, shift_name,
planned_time_min, run_time_min, downtime_min, downtime_reason,
actual_output_units, good_units, defective_units
