SELECT 'row_count' AS check_name, *, expected IS NULL OR expected = actual AS passed
FROM (SELECT table_name, row_count AS actual,
             CASE table_name
                 WHEN 'dim_shift' THEN 3
                 WHEN 'dim_downtime_reason' THEN 8
                 WHEN 'dim_machine' THEN (SELECT count(DISTINCT machine_sk) FROM fact_oee_daily)
                 WHEN 'fact_oee_daily'
                     THEN (SELECT coalesce(sum([3, 3, 3, 3, 3, 2, 0][isodow(day)]), 0)::BIGINT
                           FROM dim_machine,
                                (SELECT unnest(generate_series(
                                     min(full_date), max(full_date), INTERVAL 1 DAY)) AS day
                                 FROM dim_date))
             END AS expected
      FROM $star_sizes)
