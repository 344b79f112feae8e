coalesce(shift_name IN (SELECT shift_name FROM dim_shift), false)
