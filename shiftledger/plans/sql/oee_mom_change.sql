SELECT *, lag(oee_pct) OVER (ORDER BY year_num, month_num) AS previous_oee_pct,
       oee_pct - previous_oee_pct AS change_points,
       CASE WHEN round(change_points, 4) > 0 THEN '▲ Improving'
            WHEN round(change_points, 4) < 0 THEN '▼ Declining'
            WHEN change_points IS NOT NULL THEN 'Flat' END AS trend
FROM (SELECT year_num, month_num, $oee AS oee_pct
      FROM $rated_facts JOIN dim_date USING (date_key)
      GROUP BY year_num, month_num)
