WITH levels AS (
    SELECT if(shift_name IS NULL, 'weekday', 'shift') AS factor,
           coalesce(shift_name, weekday_name) AS name, $oee AS oee
    FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)
    GROUP BY GROUPING SETS (shift_name, weekday_name)
    HAVING oee IS NOT NULL)
SELECT factor, count(oee)::INT AS level_count,
       first(name ORDER BY round(oee, 4) DESC, name) AS best_level,
       first(oee ORDER BY round(oee, 4) DESC, name) AS best_oee_pct,
       first(name ORDER BY round(oee, 4), name) AS worst_level,
       first(oee ORDER BY round(oee, 4), name) AS worst_oee_pct,
       best_oee_pct - worst_oee_pct AS spread_points
FROM (SELECT unnest(['shift', 'weekday']) AS factor) LEFT JOIN levels USING (factor)
GROUP BY factor
