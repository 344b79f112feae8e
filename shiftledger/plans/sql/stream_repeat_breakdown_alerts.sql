WITH broken AS (
    SELECT DISTINCT machine_id, full_date, shift_name
    FROM $dated_records
    WHERE downtime_reason = 'Unplanned Breakdown' AND $known_shift)
SELECT machine_id, alert_date, count(*)::INT AS breakdowns, min(full_date) AS first_date
FROM (SELECT DISTINCT machine_id, full_date AS alert_date FROM broken)
JOIN broken USING (machine_id)
WHERE alert_date - full_date BETWEEN 0 AND 2
GROUP BY machine_id, alert_date
HAVING breakdowns >= 3
