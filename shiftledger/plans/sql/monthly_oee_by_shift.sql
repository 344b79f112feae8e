SELECT year_month, shift_name, $oee AS oee_pct FROM $wide_facts GROUP BY year_month, shift_name
