WITH days AS (
    SELECT machine_id, full_date,
           last(struct_pack(machine_name, machine_type, theoretical_max_output) ORDER BY record_id)
               AS attributes
    FROM $dated_records
    WHERE COLUMNS('^(full_date|machine_.*|theoretical_max_output)') IS NOT NULL
    GROUP BY machine_id, full_date),
runs AS (
    SELECT machine_id, attributes, min(full_date) AS valid_from, count(*) AS days_seen
    FROM (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY full_date)
                    - row_number() OVER (PARTITION BY machine_id, attributes ORDER BY full_date) run
          FROM days)
    GROUP BY machine_id, attributes, run)
SELECT machine_id, (row_number() OVER in_order)::INT AS version_no, attributes.*, valid_from,
       lead(valid_from) OVER in_order AS valid_to, days_seen
FROM runs
WINDOW in_order AS (PARTITION BY machine_id ORDER BY valid_from)
