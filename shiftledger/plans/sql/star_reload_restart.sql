SELECT machine_id, row_number() OVER (ORDER BY machine_id) AS machine_sk,
       first(machine_name ORDER BY record_id) AS machine_name, count(*) AS facts,
       min(full_date) AS first_date, max(full_date) AS last_date,
       sum(planned_time_min)::BIGINT AS planned_time_min, sum(good_units)::BIGINT AS good_units
FROM $loadable_records
GROUP BY machine_id
