SELECT $oee AS oee_pct, $availability AS availability_pct, $performance AS performance_pct,
       $quality AS quality_pct, 85 - oee_pct AS gap_points
FROM $wide_facts
HAVING count(*) > 0
