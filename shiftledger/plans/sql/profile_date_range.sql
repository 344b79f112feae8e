SELECT unnest(['min_date', 'max_date']) AS check_name, 'prod_date' AS column_name,
       NULL::BIGINT AS n, unnest([min(full_date), max(full_date)]) AS date_value,
       NULL::BOOLEAN AS passed
FROM $dated_records
