SELECT machine_id, row_number() OVER worst_first AS place, minutes / 60 AS downtime_hours,
       1e2 * minutes / nullif(sum(minutes) OVER (), 0) AS share_pct,
       1e2 * sum(minutes) OVER worst_first / nullif(sum(minutes) OVER (), 0) AS cumulative_share_pct,
       place <= 2 AS in_top_k
FROM (SELECT machine_id, sum(downtime_min) AS minutes FROM $rated_facts GROUP BY machine_id)
WINDOW worst_first AS (ORDER BY minutes DESC, machine_id)
