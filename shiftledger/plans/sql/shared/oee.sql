CASE WHEN sum(good_units) = 0 THEN 0
     ELSE $availability * sum(good_units) / nullif(sum(ideal), 0) END
