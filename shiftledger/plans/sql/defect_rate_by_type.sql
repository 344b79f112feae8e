SELECT machine_type, $defect_rate AS defect_rate_pct FROM $wide_facts GROUP BY machine_type
