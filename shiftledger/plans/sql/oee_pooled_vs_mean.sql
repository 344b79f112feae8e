SELECT machine_id, count(*) AS facts, count(own_oee) AS facts_averaged, $oee AS pooled_oee_pct,
       avg(own_oee) AS mean_oee_pct
FROM (SELECT *, if(good_units = 0, 0,
                   1e2 * run_time_min / nullif(planned_time_min, 0) * good_units / nullif(ideal, 0))
                    AS own_oee
      FROM $rated_facts)
GROUP BY machine_id
