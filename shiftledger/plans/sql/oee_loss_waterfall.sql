SELECT machine_type, year_num, month_num, sum(theoretical_max_output)::BIGINT AS capacity_units,
       capacity_units - sum(ideal) AS availability_loss,
       sum(ideal) - sum(actual_output) AS performance_loss,
       (sum(actual_output) - sum(good_units))::BIGINT AS quality_loss,
       sum(good_units)::BIGINT AS good_units,
       CASE WHEN round(availability_loss, 4) >= greatest(round(performance_loss, 4), quality_loss)
                THEN 'availability'
            WHEN round(performance_loss, 4) >= quality_loss THEN 'performance'
            ELSE 'quality' END AS largest_loss
FROM $rated_facts JOIN dim_date USING (date_key)
WHERE planned_time_min > 0
GROUP BY machine_type, year_num, month_num
