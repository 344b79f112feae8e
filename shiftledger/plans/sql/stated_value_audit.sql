WITH judged AS (
    SELECT machine_id,
           month_text <> monthname(full_date) AS month_text,
           weekday_text <> dayname(full_date) AS weekday_text,
           CASE WHEN NOT isnan(COLUMNS('^stated_')) THEN round(abs(COLUMNS('^stated_')), 4) > 0.1 END
    FROM (SELECT * REPLACE (
              stated_availability - 1e2 * run_time_min / nullif(planned_time_min, 0)
                  AS stated_availability,
              stated_performance - 1e2 * actual_output_units * planned_time_min
                  / nullif(theoretical_max_output::BIGINT * run_time_min, 0) AS stated_performance,
              stated_quality - 1e2 * good_units / nullif(actual_output_units, 0) AS stated_quality,
              stated_oee - 1e2 * good_units / nullif(theoretical_max_output, 0) AS stated_oee)
          FROM $dated_records
          WHERE machine_id IS NOT NULL))
SELECT machine_id, column_name, count(wrong) AS compared, count(*) FILTER (wrong) AS mismatches
FROM judged UNPIVOT INCLUDE NULLS (wrong FOR column_name IN (COLUMNS(* EXCLUDE (machine_id))))
GROUP BY machine_id, column_name
