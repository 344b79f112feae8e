WITH checks AS (FROM ($row_count_check) UNION ALL FROM ($orphan_check))
$with_verdict
