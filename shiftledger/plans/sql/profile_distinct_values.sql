SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(record_id)) AS place,
       value, min(record_id) AS first_record_id, count(*) AS n
FROM (SELECT record_id, unnest(['shift_name', 'downtime_reason']) AS column_name,
             unnest([shift_name, downtime_reason]) AS value
      FROM production_records)
GROUP BY column_name, value
