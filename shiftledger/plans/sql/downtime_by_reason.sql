SELECT reason_name, $hours AS downtime_hours,
       (row_number() OVER (ORDER BY sum(downtime_min) DESC, reason_name))::INT AS place
FROM $wide_facts
WHERE reason_name <> 'No Downtime'
GROUP BY reason_name
