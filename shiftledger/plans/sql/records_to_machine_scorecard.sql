WITH judged AS (
    SELECT *, $ideal AS ideal,
           record_id = min(record_id) OVER (PARTITION BY prod_date, machine_id, shift_name) AS kept,
           coalesce(theoretical_max_output > 0 AND $plausible, false) AS sound
    FROM production_records
    WHERE machine_id IS NOT NULL)
SELECT *, $band AS band
FROM (SELECT machine_id, count(*) FILTER (NOT kept) AS duplicate_records,
             count(*) FILTER (kept AND NOT sound) AS rejected_records,
             count(*) FILTER (kept AND sound) AS sound_records
      FROM judged GROUP BY machine_id)
LEFT JOIN (SELECT machine_id, $hours AS downtime_hours, $oee AS oee_pct
           FROM judged WHERE kept AND sound GROUP BY machine_id) USING (machine_id)
