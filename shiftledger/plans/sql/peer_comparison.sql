SELECT machine_id, machine_type, oee_pct, max(oee_pct) OVER peers AS best_oee_pct, downtime_hours,
       downtime_hours / min(downtime_hours) FILTER (downtime_hours > 0) OVER peers
           AS downtime_multiple,
       unplanned_pct, unplanned_pct - min(unplanned_pct) OVER peers AS unplanned_gap_points
FROM (SELECT machine_id, machine_type, $oee AS oee_pct, $hours AS downtime_hours,
             $unplanned AS unplanned_pct
      FROM $rated_facts JOIN dim_downtime_reason USING (reason_sk)
      GROUP BY machine_id, machine_type)
WINDOW peers AS (PARTITION BY machine_type)
