SELECT machine_id, $measure_sums,
       sum(if(reason_name = 'Unplanned Breakdown', downtime_min, 0))::BIGINT AS breakdown_min,
       sum(theoretical_max_output)::BIGINT AS capacity_units, sum(ideal) AS ideal_output
FROM $rated_facts JOIN dim_downtime_reason USING (reason_sk)
GROUP BY machine_id
