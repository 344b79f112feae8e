WITH days AS (
    SELECT machine_id, full_date, sum(run_time_min) AS run_time_min,
           sum(planned_time_min) AS planned_time_min, sum(good_units) AS good_units,
           sum(ideal) AS ideal
    FROM $rated_facts JOIN dim_date USING (date_key)
    GROUP BY machine_id, full_date),
so_far AS (
    SELECT today.full_date, past.* RENAME (full_date AS past_date)
    FROM days today JOIN days past USING (machine_id)
    WHERE past.full_date <= today.full_date)
SELECT machine_id, full_date, oee_pct AS day_oee_pct, trailing_oee_pct, trailing_days, ytd_oee_pct
FROM $daily_oee
JOIN (SELECT machine_id, full_date, $oee AS trailing_oee_pct, count(*)::INT AS trailing_days
      FROM so_far WHERE full_date - past_date < 30
      GROUP BY machine_id, full_date) USING (machine_id, full_date)
JOIN (SELECT machine_id, full_date, $oee AS ytd_oee_pct
      FROM so_far WHERE year(full_date) = year(past_date)
      GROUP BY machine_id, full_date) USING (machine_id, full_date)
