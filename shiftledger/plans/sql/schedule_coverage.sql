WITH reported AS (
    SELECT machine_id, full_date, shift_sk, count(*) AS facts
    FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_shift USING (shift_sk)
    GROUP BY machine_id, full_date, shift_sk)
SELECT machine_id, year(full_date)::INT AS year_num, month(full_date)::INT AS month_num,
       count(*) FILTER (scheduled) AS scheduled_slots,
       count(*) FILTER (scheduled AND facts IS NULL) AS missing_slots,
       count(facts) FILTER (NOT scheduled) AS unscheduled_slots,
       coalesce(sum(facts - 1), 0)::BIGINT AS surplus_facts,
       1e2 * (scheduled_slots - missing_slots) / nullif(scheduled_slots, 0) AS coverage_pct
FROM (SELECT machine_id, min(full_date) AS first_date, max(full_date) AS last_date
      FROM reported GROUP BY machine_id)
JOIN $calendar_slots ON full_date BETWEEN first_date AND last_date
LEFT JOIN reported USING (machine_id, full_date, shift_sk)
GROUP BY machine_id, year_num, month_num
