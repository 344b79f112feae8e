SELECT 'no_downtime' AS check_name, 'downtime_reason' AS column_name, count(*) AS n,
       NULL::DATE AS date_value, NULL::BOOLEAN AS passed
FROM production_records
WHERE downtime_reason = 'No Downtime'
