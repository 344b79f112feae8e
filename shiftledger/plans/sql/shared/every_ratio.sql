$availability AS availability_pct, $performance AS performance_pct, $quality AS quality_pct,
$defect_rate AS defect_rate_pct, $unplanned AS unplanned_pct, $oee AS oee_pct,
85 - oee_pct AS gap_points
