SELECT record_id, $core_fields, count(*) OVER same_key AS copies
FROM production_records
WINDOW same_key AS (PARTITION BY prod_date, machine_id, shift_name)
QUALIFY record_id = min(record_id) OVER same_key
