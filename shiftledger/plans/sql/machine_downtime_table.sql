SELECT machine_id, $hours AS downtime_hours, $unplanned AS unplanned_pct, $severity AS severity
FROM $wide_facts
GROUP BY machine_id
