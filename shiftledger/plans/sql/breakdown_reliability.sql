SELECT machine_id, count(repair) AS breakdowns, count(service) AS services,
       sum(run_time_min) / 60 / nullif(breakdowns, 0) AS mtbf_hours, avg(repair) AS mttr_min,
       median(repair::DOUBLE) AS median_repair_min,
       1e2 * coalesce(sum(repair), 0) / sum(coalesce(repair, service)) AS reactive_pct
FROM (SELECT *,
             if(reason_name = 'Unplanned Breakdown' AND downtime_min > 0, downtime_min, NULL) repair,
             if(reason_name = 'Planned Maintenance' AND downtime_min > 0, downtime_min, NULL) service
      FROM $rated_facts JOIN dim_downtime_reason USING (reason_sk))
GROUP BY machine_id
