CASE WHEN unplanned_pct >= 40 THEN 'CRITICAL'
     WHEN unplanned_pct >= 30 THEN 'HIGH'
     WHEN unplanned_pct < 30 THEN 'MODERATE' END
