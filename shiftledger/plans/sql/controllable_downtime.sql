SELECT controllable, reason_category, facts, minutes / 60 AS downtime_hours,
       1e2 * minutes / nullif(sum(minutes) OVER (), 0) AS share_pct,
       1e2 * sum(minutes) OVER (PARTITION BY controllable) / nullif(sum(minutes) OVER (), 0)
           AS flag_share_pct
FROM (SELECT controllable, reason_category, count(*) AS facts, sum(downtime_min) AS minutes
      FROM fact_oee_daily JOIN dim_downtime_reason USING (reason_sk)
      WHERE reason_name <> 'No Downtime'
      GROUP BY controllable, reason_category)
