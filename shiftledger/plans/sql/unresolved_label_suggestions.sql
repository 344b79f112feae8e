WITH names(column_name, sk, name) AS (
    SELECT 'shift_name', shift_sk, shift_name FROM dim_shift
    UNION ALL
    SELECT 'downtime_reason', reason_sk, reason_name FROM dim_downtime_reason),
spellings AS (
    SELECT column_name, raw_value, count(*) AS records, count(DISTINCT machine_id) AS machines
    FROM (SELECT machine_id, unnest(['shift_name', 'downtime_reason']) AS column_name,
                 unnest([shift_name, downtime_reason]) AS raw_value
          FROM production_records) cells
    ANTI JOIN (SELECT column_name, name AS raw_value FROM names) USING (column_name, raw_value)
    WHERE raw_value IS NOT NULL
    GROUP BY column_name, raw_value),
nearest AS (
    SELECT column_name, raw_value, name AS suggestion,
           levenshtein(regexp_replace(lower(raw_value), '[^a-z0-9]', '', 'g'),
                       regexp_replace(lower(name), '[^a-z0-9]', '', 'g'))::INT AS distance
    FROM spellings JOIN names USING (column_name)
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY column_name, raw_value ORDER BY distance, sk) = 1)
FROM spellings LEFT JOIN nearest USING (column_name, raw_value)
