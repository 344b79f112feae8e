SELECT dense_rank() OVER (ORDER BY machine_id) AS machine_sk,
       machine_id, machine_name, machine_type, theoretical_max_output
FROM production_records
WHERE machine_id IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY machine_id)
