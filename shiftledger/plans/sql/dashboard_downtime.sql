SELECT 'kpi' AS visual, 'plant' AS label, 'all' AS series, downtime_hours, unplanned_pct,
       NULL::BOOLEAN AS is_peak, NULL::INT AS place
FROM ($downtime_kpis)
UNION ALL
SELECT 'machine', machine_id, 'all', downtime_hours, unplanned_pct, NULL, NULL
FROM ($machine_downtime_table)
UNION ALL
SELECT 'month', year_month, 'all', downtime_hours, NULL, is_peak, NULL FROM ($monthly_downtime_peak)
UNION ALL
SELECT 'reason', reason_name, 'all', downtime_hours, NULL, NULL, place FROM ($downtime_by_reason)
UNION ALL
SELECT 'machine_reason', machine_id, reason_name, coalesce(downtime_hours, 0), NULL, NULL, NULL
FROM (FROM (SELECT DISTINCT machine_id FROM $wide_facts), dim_downtime_reason)
LEFT JOIN ($machine_downtime_reasons) USING (machine_id, reason_name)
WHERE reason_name <> 'No Downtime'
