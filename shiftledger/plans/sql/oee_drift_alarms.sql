WITH RECURSIVE days AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY full_date) AS day_no
    FROM $daily_oee WHERE oee_pct IS NOT NULL),
walk(machine_id, day_no, full_date, baseline_pct, score) AS (
    SELECT machine_id, 30::BIGINT, NULL::DATE, avg(oee_pct), 0e0
    FROM days WHERE day_no <= 30 GROUP BY machine_id
    UNION ALL
    SELECT days.machine_id, days.day_no, days.full_date, baseline_pct,
           greatest(0, if(round(score, 4) > 80, 0, score) + baseline_pct - 5 - oee_pct)
    FROM walk JOIN days ON days.machine_id = walk.machine_id AND days.day_no = walk.day_no + 1)
SELECT machine_id, full_date AS alarm_date,
       (row_number() OVER (PARTITION BY machine_id ORDER BY full_date))::INT AS alarm_no,
       baseline_pct, score
FROM walk
WHERE round(score, 4) > 80
