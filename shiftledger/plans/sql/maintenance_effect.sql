WITH facts AS (
    FROM $rated_facts JOIN dim_date USING (date_key) JOIN dim_downtime_reason USING (reason_sk)),
sides AS (
    SELECT machine_id, service_date, sign(full_date - service_date) AS side, count(*) AS n,
           sum(if(reason_name = 'Unplanned Breakdown', downtime_min, 0))::BIGINT AS minutes,
           $defect_rate AS defects
    FROM (SELECT DISTINCT machine_id, full_date AS service_date
          FROM facts WHERE reason_name = 'Planned Maintenance')
    JOIN facts USING (machine_id)
    WHERE abs(full_date - service_date) <= 7
    GROUP BY machine_id, service_date, side)
SELECT machine_id, service_date,
       coalesce(max(n) FILTER (side < 0), 0) AS facts_before,
       coalesce(max(n) FILTER (side > 0), 0) AS facts_after,
       coalesce(max(minutes) FILTER (side < 0), 0) AS breakdown_min_before,
       coalesce(max(minutes) FILTER (side > 0), 0) AS breakdown_min_after,
       max(defects) FILTER (side < 0) AS defect_pct_before,
       max(defects) FILTER (side > 0) AS defect_pct_after
FROM sides
GROUP BY machine_id, service_date
