(planned_time_min BETWEEN 400 AND 500 AND run_time_min BETWEEN 0 AND 480
 AND downtime_min BETWEEN 0 AND 480
 AND good_units BETWEEN 0 AND 500 AND defective_units BETWEEN 0 AND 500)
