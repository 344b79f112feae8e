SELECT machine_id, max(oee) FILTER (shift_name = 'Morning') AS morning_oee_pct,
       max(oee) FILTER (shift_name = 'Afternoon') AS afternoon_oee_pct,
       max(oee) FILTER (shift_name = 'Night') AS night_oee_pct,
       morning_oee_pct - night_oee_pct AS gap_points
FROM (SELECT machine_id, shift_name, $oee AS oee
      FROM $rated_facts JOIN dim_shift USING (shift_sk)
      GROUP BY machine_id, shift_name)
GROUP BY machine_id
