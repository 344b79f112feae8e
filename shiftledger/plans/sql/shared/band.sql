CASE WHEN oee_pct IS NULL THEN NULL
     WHEN round(oee_pct, 4) < 60 THEN 'Red'
     WHEN round(oee_pct, 4) > 75 THEN 'Green'
     ELSE 'Yellow' END
