WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY full_date DESC) AS age
    FROM $daily_oee),
red AS (
    SELECT machine_id, full_date, age,
           age - row_number() OVER (PARTITION BY machine_id ORDER BY full_date DESC) AS streak
    FROM days WHERE round(oee_pct, 4) < 60)
SELECT machine_id, min(full_date) AS first_date, max(full_date) AS last_date,
       count(DISTINCT full_date) AS red_days, $oee AS oee_pct, min(age) = 1 AS ongoing
FROM $rated_facts JOIN dim_date USING (date_key) JOIN red USING (machine_id, full_date)
GROUP BY machine_id, streak
HAVING red_days >= 3
