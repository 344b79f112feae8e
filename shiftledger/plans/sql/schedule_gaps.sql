WITH reported AS (
    SELECT DISTINCT machine_id, full_date, shift_sk, true AS has_fact
    FROM $rated_facts JOIN dim_date USING (date_key)),
slots AS (
    SELECT *, count(has_fact) OVER (PARTITION BY machine_id) AS reported_in_all,
           count(has_fact) OVER (PARTITION BY machine_id ORDER BY full_date, shift_start_time)
               AS reported_before
    FROM (FROM dim_machine, $calendar_slots WHERE scheduled)
    LEFT JOIN reported USING (machine_id, full_date, shift_sk))
SELECT machine_id, min(full_date) AS first_date,
       first(shift_name ORDER BY full_date, shift_start_time) AS first_shift,
       max(full_date) AS last_date,
       last(shift_name ORDER BY full_date, shift_start_time) AS last_shift, count(*) AS missing_slots
FROM slots
WHERE has_fact IS NULL AND reported_before BETWEEN 1 AND reported_in_all - 1
GROUP BY machine_id, reported_before
