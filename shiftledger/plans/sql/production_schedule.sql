SELECT machine_id, full_date, shift_name, full_date + shift_start_time::TIME AS shift_start,
       full_date + (shift_end_time <= shift_start_time)::INT + shift_end_time::TIME AS shift_end
FROM dim_machine, dim_shift, (SELECT DATE '2024-01-01' + range::INT AS full_date FROM range(366))
WHERE $is_scheduled
