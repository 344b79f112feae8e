WITH checks AS (
    FROM ($row_count_check)
    UNION ALL
    FROM ($orphan_check)
    UNION ALL
    SELECT key_kind || '_key', table_name, surplus_rows, 0, passed FROM ($primary_key_check)
    UNION ALL
    SELECT 'column_declarations', table_name,
           coalesce(list_sum(too_long_per_row), 0)::BIGINT AS bad_values, 0, bad_values = 0
    FROM $too_long_values)
$with_verdict
