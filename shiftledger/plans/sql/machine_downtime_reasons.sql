SELECT machine_id, reason_name, $hours AS downtime_hours
FROM $wide_facts
WHERE reason_name <> 'No Downtime'
GROUP BY machine_id, reason_name
