SELECT $hours AS downtime_hours, $unplanned AS unplanned_pct FROM $wide_facts HAVING count(*) > 0
