WITH days AS (
    SELECT machine_id, machine_type, full_date,
           bool_or(reason_name = 'Unplanned Breakdown') AS broke,
           bool_or(reason_name = 'Planned Maintenance') AS serviced
    FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_downtime_reason USING (reason_sk)
    GROUP BY machine_id, machine_type, full_date)
SELECT days.machine_type, (days.full_date - service.full_date)::INT AS days_since_service,
       count(*) AS machine_days, count(*) FILTER (days.broke) AS breakdown_days,
       1e2 * breakdown_days / machine_days AS breakdown_pct
FROM days
ASOF JOIN (FROM days WHERE serviced) service
    ON days.machine_id = service.machine_id AND days.full_date > service.full_date
GROUP BY days.machine_type, days_since_service
