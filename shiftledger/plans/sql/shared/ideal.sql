CASE WHEN planned_time_min = 0 THEN 0
     ELSE theoretical_max_output::DOUBLE * run_time_min / planned_time_min END
