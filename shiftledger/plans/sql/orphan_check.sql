SELECT 'orphans' AS check_name, *, 0::BIGINT AS expected, actual = 0 AS passed
FROM (SELECT 'dim_machine', count(*) FROM fact_oee_daily ANTI JOIN dim_machine USING (machine_sk)
      UNION ALL
      SELECT 'dim_shift', count(*) FROM fact_oee_daily ANTI JOIN dim_shift USING (shift_sk)
      UNION ALL
      SELECT 'dim_date', count(*) FROM fact_oee_daily ANTI JOIN dim_date USING (date_key)
      UNION ALL
      SELECT 'dim_downtime_reason', count(*)
      FROM fact_oee_daily ANTI JOIN dim_downtime_reason USING (reason_sk)) t(table_name, actual)
