SELECT full_date, shift_name, count(*) AS machines, sum(planned_time_min)::BIGINT AS planned_time_min,
       sum(run_time_min)::BIGINT AS run_time_min, sum(good_units)::BIGINT AS good_units,
       $oee AS oee_pct
FROM (SELECT *, $ideal AS ideal
      FROM $dated_records
      WHERE $known_shift AND full_date IS NOT NULL AND machine_id IS NOT NULL
        AND theoretical_max_output IS NOT NULL AND planned_time_min IS NOT NULL
        AND run_time_min IS NOT NULL AND good_units IS NOT NULL
      QUALIFY record_id = max(record_id) OVER (PARTITION BY full_date, machine_id, shift_name))
GROUP BY full_date, shift_name
