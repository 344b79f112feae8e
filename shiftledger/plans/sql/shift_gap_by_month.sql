WITH gaps AS (
    SELECT year_num, month_num, max(oee) FILTER (shift_name = 'Morning') AS morning_oee_pct,
           max(oee) FILTER (shift_name = 'Night') AS night_oee_pct,
           morning_oee_pct - night_oee_pct AS gap_points
    FROM (SELECT year_num, month_num, shift_name, $oee AS oee
          FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)
          GROUP BY GROUPING SETS ((year_num, month_num, shift_name), (shift_name)))
    GROUP BY year_num, month_num)
SELECT *, (SELECT gap_points FROM gaps WHERE year_num IS NULL) AS overall_gap_points
FROM gaps
WHERE year_num IS NOT NULL
