(1e2 * sum(if(reason_name = 'Unplanned Breakdown', downtime_min, 0)) / nullif(sum(downtime_min), 0))
