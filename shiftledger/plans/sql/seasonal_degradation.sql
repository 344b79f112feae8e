SELECT machine_id, shift_name, max(if(in_season, facts, 0)) AS season_facts,
       max(if(in_season, 0, facts)) AS other_facts,
       max(oee) FILTER (in_season) AS season_oee_pct,
       max(oee) FILTER (NOT in_season) AS other_oee_pct,
       other_oee_pct - season_oee_pct AS drop_points
FROM (SELECT machine_id, shift_name, month_num IN (6, 7) AS in_season, count(*) AS facts, $oee AS oee
      FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)
      GROUP BY machine_id, shift_name, in_season)
GROUP BY machine_id, shift_name
