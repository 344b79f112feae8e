WITH stored AS (
    SELECT machine_id, full_date, shift_name, planned_time_min, run_time_min, good_units
    FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)),
latest AS (
    SELECT machine_id, full_date, shift_name, planned_time_min, run_time_min, good_units
    FROM $dated_records
    WHERE $known_shift AND full_date IS NOT NULL AND machine_id IS NOT NULL
      AND planned_time_min IS NOT NULL AND run_time_min IS NOT NULL AND good_units IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY full_date, machine_id, shift_name)),
summaries AS (
    SELECT is_after, machine_id, year(full_date)::INT AS year_num,
           month(full_date)::INT AS month_num,
           {facts: count(*), planned_time_min: sum(planned_time_min)::BIGINT,
            run_time_min: sum(run_time_min)::BIGINT, good_units: sum(good_units)::BIGINT} AS sums
    FROM (SELECT false AS is_after, * FROM stored
          UNION ALL
          SELECT true, * FROM stored ANTI JOIN latest USING (machine_id, full_date, shift_name)
          UNION ALL
          SELECT true, * FROM latest)
    GROUP BY is_after, machine_id, year_num, month_num)
SELECT machine_id, year_num, month_num, unnest(later.sums),
       earlier.sums.good_units AS previous_good_units,
       CASE WHEN earlier.sums IS NULL THEN 'new'
            WHEN earlier.sums = later.sums THEN 'unchanged' ELSE 'restated' END AS change_type
FROM (FROM summaries WHERE is_after) later
LEFT JOIN (FROM summaries WHERE NOT is_after) earlier USING (machine_id, year_num, month_num)
