WITH lengths AS (
    SELECT list(length(COLUMNS(*)::TEXT)) FROM (SELECT $core_fields FROM production_records))
SELECT column_name, coalesce(len([n FOR n IN sizes IF n IS NULL]), 0) AS null_rows,
       CASE WHEN column_name = 'machine_id' THEN 10
            WHEN column_name = 'shift_name' THEN 20
            WHEN column_name IN ('machine_name', 'machine_type', 'downtime_reason') THEN 50
       END AS max_length,
       coalesce(len([n FOR n IN sizes IF n > max_length]), 0) AS too_long_rows,
       if(max_length IS NULL, NULL, list_max(sizes))::INT AS longest,
       null_rows + too_long_rows = 0 AS passed
FROM lengths UNPIVOT INCLUDE NULLS (sizes FOR column_name IN (COLUMNS(*)))
