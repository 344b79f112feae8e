WITH layout(table_name, names) AS (VALUES
    ('dim_machine',
     ['machine_sk', 'machine_id', 'machine_name', 'machine_type', 'theoretical_max_output']),
    ('dim_shift', ['shift_sk', 'shift_name', 'shift_start_time', 'shift_end_time']),
    ('dim_downtime_reason', ['reason_sk', 'reason_name', 'reason_category', 'controllable']),
    ('dim_date', ['date_key', 'full_date', 'day_num', 'month_num', 'month_name', 'quarter_num',
                  'year_num', 'week_num', 'weekday_num', 'weekday_name']),
    ('fact_oee_daily', ['fact_sk', 'date_key', 'machine_sk', 'shift_sk', 'reason_sk',
                        'planned_time_min', 'run_time_min', 'downtime_min', 'actual_output',
                        'good_units', 'defective_units'])),
listed AS (
    SELECT table_name, unnest(names) AS column_name,
           generate_subscripts(names, 1)::INT AS column_position
    FROM layout)
SELECT listed.*,
       CASE WHEN column_name = 'machine_id' THEN 10
            WHEN column_name IN ('month_name', 'weekday_name') THEN 15
            WHEN column_name = 'shift_name' THEN 20
            WHEN column_name = 'reason_category' THEN 30
            WHEN column_name IN ('machine_name', 'machine_type', 'reason_name') THEN 50
       END AS max_length,
       column_position = 1 AS is_primary_key,
       (SELECT table_name FROM layout WHERE names[1] = column_name AND column_position > 1)
           AS refers_to,
       row_count - coalesce(len([n FOR n IN too_long_per_row IF n > 0]), 0) AS row_count
FROM listed JOIN $star_sizes USING (table_name) JOIN $too_long_values USING (table_name)
