SELECT weekday_num, weekday_name, $oee AS oee_pct FROM $wide_facts GROUP BY weekday_num, weekday_name
