SELECT machine_id, $every_ratio, $hours AS downtime_hours, $band AS band
FROM $rated_facts JOIN dim_downtime_reason USING (reason_sk)
GROUP BY machine_id
