SELECT machine_id, unnest(['availability', 'performance', 'quality']) AS component,
       unnest([$availability, $performance, $quality]) AS value_pct
FROM $wide_facts
GROUP BY machine_id
