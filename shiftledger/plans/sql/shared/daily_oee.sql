(SELECT machine_id, full_date, $oee AS oee_pct
 FROM $rated_facts JOIN dim_date USING (date_key)
 GROUP BY machine_id, full_date)
