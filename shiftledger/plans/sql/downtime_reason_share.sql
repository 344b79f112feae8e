SELECT reason_name, 1e2 * sum(downtime_min) / nullif(sum(sum(downtime_min)) OVER (), 0) AS share_pct
FROM $wide_facts
WHERE reason_name <> 'No Downtime'
GROUP BY reason_name
