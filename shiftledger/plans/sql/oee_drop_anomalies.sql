WITH days AS (FROM $daily_oee WHERE oee_pct IS NOT NULL)
SELECT machine_id, today.full_date, today.oee_pct, count(*)::INT AS baseline_days,
       avg(past.oee_pct) AS baseline_mean, stddev_samp(past.oee_pct) AS baseline_sd,
       (today.oee_pct - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM days today JOIN days past USING (machine_id)
WHERE today.full_date - past.full_date BETWEEN 1 AND 30
GROUP BY machine_id, today.full_date, today.oee_pct
HAVING baseline_days >= 10 AND round(baseline_sd, 4) > 0 AND round(z_score, 4) <= -3
