SELECT 'kpi' AS visual, unnest(['best_shift', 'worst_shift', 'shift_gap']) AS label,
       unnest([best_shift, worst_shift, 'all']) AS series,
       unnest([best_oee_pct, worst_oee_pct, gap_points]) AS value, NULL::INT AS place
FROM ($shift_gap_kpis)
UNION ALL
SELECT 'type_oee', machine_type, 'all', oee_pct, NULL FROM ($oee_by_machine_type)
UNION ALL
SELECT 'type_defect_rate', machine_type, 'all', defect_rate_pct, NULL FROM ($defect_rate_by_type)
UNION ALL
SELECT 'weekday_oee', weekday_name, 'all', oee_pct, weekday_num FROM ($oee_by_weekday)
UNION ALL
SELECT 'shift_trend', year_month, shift_name, oee_pct, NULL FROM ($monthly_oee_by_shift)
