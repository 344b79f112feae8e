SELECT machine_id, machine_name, sum(downtime_min)::BIGINT AS downtime_min,
       sum(if(reason_category = 'Unplanned', downtime_min, 0))::BIGINT AS unplanned_min,
       sum(if(reason_category = 'Planned', downtime_min, 0))::BIGINT AS planned_stop_min,
       sum(if(reason_category = 'Supply', downtime_min, 0))::BIGINT AS supply_min,
       sum(if(reason_category = 'External', downtime_min, 0))::BIGINT AS external_min,
       sum(if(reason_category = 'Quality', downtime_min, 0))::BIGINT AS quality_min,
       sum(if(reason_category = 'Labour', downtime_min, 0))::BIGINT AS labour_min,
       $unplanned AS unplanned_pct, $severity AS severity
FROM $rated_facts JOIN dim_downtime_reason USING (reason_sk)
GROUP BY machine_id, machine_name
