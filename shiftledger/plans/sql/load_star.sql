SELECT list_position(['dim_machine', 'dim_shift', 'dim_downtime_reason', 'dim_date',
                      'fact_oee_daily'], table_name) AS load_order,
       table_name, row_count AS rows_loaded
FROM ($star_reload_strict)
WHERE attempt = 2
