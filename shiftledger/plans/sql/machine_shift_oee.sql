SELECT machine_id, shift_name, $oee AS oee_pct FROM $wide_facts GROUP BY machine_id, shift_name
