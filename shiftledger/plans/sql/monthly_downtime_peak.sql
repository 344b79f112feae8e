SELECT year_month, $hours AS downtime_hours,
       rank() OVER (ORDER BY sum(downtime_min) DESC) = 1 AS is_peak
FROM $wide_facts
GROUP BY year_month
