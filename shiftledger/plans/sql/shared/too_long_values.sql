(VALUES ('dim_machine', (SELECT list((length(machine_id) > 10)::INT + (length(machine_name) > 50)::INT
                                     + (length(machine_type) > 50)::INT) FROM dim_machine)),
        ('dim_shift', (SELECT list((length(shift_name) > 20)::INT) FROM dim_shift)),
        ('dim_downtime_reason', (SELECT list((length(reason_name) > 50)::INT
                                             + (length(reason_category) > 30)::INT)
                                 FROM dim_downtime_reason)),
        ('dim_date', (SELECT list((length(month_name) > 15)::INT + (length(weekday_name) > 15)::INT)
                      FROM dim_date)),
        ('fact_oee_daily', [])) limits(table_name, too_long_per_row)
