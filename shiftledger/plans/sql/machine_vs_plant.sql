SELECT *, oee_pct - plant_oee_pct AS difference_points,
       CASE WHEN oee_pct IS NULL THEN NULL
            WHEN round(oee_pct, 4) >= 85 THEN 'World Class'
            WHEN round(oee_pct, 4) >= round(plant_oee_pct, 4) THEN 'Above Plant Average'
            WHEN round(oee_pct, 4) >= 60 THEN 'Below Plant Average'
            ELSE 'Critical Underperformer' END AS performance_class
FROM (SELECT machine_id, machine_name, $oee AS oee_pct,
             (SELECT $oee FROM $rated_facts) AS plant_oee_pct
      FROM $rated_facts
      GROUP BY machine_id, machine_name)
