SELECT record_id, received_at, $core_fields, count(*) OVER same_key AS versions
FROM production_records
WHERE prod_date IS NOT NULL AND machine_id IS NOT NULL AND shift_name IS NOT NULL
WINDOW same_key AS (PARTITION BY prod_date, machine_id, shift_name)
QUALIFY record_id = max(record_id) OVER same_key
