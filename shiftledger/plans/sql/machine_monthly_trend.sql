SELECT machine_id, year_month, $oee AS oee_pct, 85e0 AS target_pct
FROM $wide_facts
GROUP BY machine_id, year_month
