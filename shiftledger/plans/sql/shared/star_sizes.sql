(VALUES ('dim_machine', (SELECT count(*) FROM dim_machine)),
        ('dim_shift', (SELECT count(*) FROM dim_shift)),
        ('dim_downtime_reason', (SELECT count(*) FROM dim_downtime_reason)),
        ('dim_date', (SELECT count(*) FROM dim_date)),
        ('fact_oee_daily', (SELECT count(*) FROM fact_oee_daily))) sizes(table_name, row_count)
