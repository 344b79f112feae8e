SELECT machine_id, 'trend' AS visual, year_month AS label, oee_pct AS value, target_pct
FROM ($machine_monthly_trend)
UNION ALL
SELECT machine_id, 'component', component, value_pct, NULL FROM ($machine_components)
UNION ALL
SELECT machine_id, 'shift', shift_name, oee_pct, NULL FROM ($machine_shift_oee)
UNION ALL
SELECT machine_id, 'reason', reason_name, downtime_hours, NULL FROM ($machine_downtime_reasons)
