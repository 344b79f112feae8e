SELECT machine_type, $oee AS oee_pct FROM $wide_facts GROUP BY machine_type
