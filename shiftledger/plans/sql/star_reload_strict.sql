WITH reloaded AS (
    SELECT table_name, row_count AS old_count,
           (SELECT count(*) FROM production_records) - facts AS blocking,
           CASE table_name WHEN 'dim_machine' THEN machines WHEN 'dim_date' THEN dates
                           WHEN 'fact_oee_daily' THEN facts ELSE row_count END AS new_count
    FROM $star_sizes,
         (SELECT count(*) AS facts, count(DISTINCT machine_id) AS machines,
                 count(DISTINCT prod_date) AS dates
          FROM $loadable_records))
SELECT 1 AS attempt, table_name, if(blocking > 0, 'aborted', 'loaded') AS status,
       blocking AS blocking_records, if(blocking > 0, old_count, new_count) AS row_count
FROM reloaded
UNION ALL
SELECT 2, table_name, 'loaded', 0, new_count FROM reloaded
