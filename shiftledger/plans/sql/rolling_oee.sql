SELECT *, avg(oee_pct) OVER recent AS rolling_oee_pct,
       (count(oee_pct) OVER recent)::INT AS months_averaged
FROM (SELECT machine_id, year_num, month_num, $oee AS oee_pct
      FROM $rated_facts JOIN dim_date USING (date_key)
      GROUP BY machine_id, year_num, month_num)
WINDOW recent AS (PARTITION BY machine_id ORDER BY year_num, month_num ROWS 2 PRECEDING)
