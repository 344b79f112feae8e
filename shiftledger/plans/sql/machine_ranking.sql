SELECT *, row_number() OVER (ORDER BY round(oee_pct, 4) DESC NULLS LAST, machine_id) AS place,
       $band AS band
FROM (SELECT machine_id, $oee AS oee_pct FROM $wide_facts GROUP BY machine_id)
