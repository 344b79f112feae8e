SELECT first(shift_name ORDER BY round(oee, 4) DESC, shift_sk) AS best_shift,
       first(oee ORDER BY round(oee, 4) DESC, shift_sk) AS best_oee_pct,
       first(shift_name ORDER BY round(oee, 4), shift_sk) AS worst_shift,
       first(oee ORDER BY round(oee, 4), shift_sk) AS worst_oee_pct,
       best_oee_pct - worst_oee_pct AS gap_points
FROM (SELECT shift_sk, shift_name, $oee AS oee FROM $wide_facts GROUP BY shift_sk, shift_name)
WHERE oee IS NOT NULL
HAVING count(*) > 0
