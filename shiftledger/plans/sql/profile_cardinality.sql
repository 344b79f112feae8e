SELECT 'distinct' AS check_name,
       unnest(['machine_id', 'shift_name', 'downtime_reason']) AS column_name,
       unnest([count(DISTINCT machine_id), count(DISTINCT shift_name),
               count(DISTINCT downtime_reason)]) AS n,
       NULL::DATE AS date_value, NULL::BOOLEAN AS passed
FROM production_records
