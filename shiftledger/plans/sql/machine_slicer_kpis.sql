WITH chosen AS (
    SELECT selection_id, machine_sk
    FROM slicer_selections, dim_machine
    WHERE coalesce(len(machine_ids), 0) = 0 OR list_contains(machine_ids, machine_id))
SELECT selection_id, count(DISTINCT machine_sk) AS machines, count(fact_sk) AS facts,
       $availability AS availability_pct, $performance AS performance_pct, $quality AS quality_pct,
       $hours AS downtime_hours, $oee AS oee_pct
FROM slicer_selections
LEFT JOIN chosen USING (selection_id)
LEFT JOIN $rated_facts USING (machine_sk)
GROUP BY selection_id
