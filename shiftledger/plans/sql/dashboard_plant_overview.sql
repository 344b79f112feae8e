SELECT 'kpi' AS visual, unnest(['oee', 'availability', 'performance', 'quality', 'gap']) AS label,
       unnest([oee_pct, availability_pct, performance_pct, quality_pct, gap_points]) AS value
FROM ($plant_kpis)
UNION ALL BY NAME
SELECT 'machine' AS visual, machine_id AS label, oee_pct AS value, place, band
FROM ($machine_ranking)
UNION ALL BY NAME
SELECT 'reason_share' AS visual, reason_name AS label, share_pct AS value
FROM ($downtime_reason_share)
UNION ALL BY NAME
SELECT 'trend' AS visual, year_month AS label, oee_pct AS value, target_pct
FROM ($monthly_oee_trend)
