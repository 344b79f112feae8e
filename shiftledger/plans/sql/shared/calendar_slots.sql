(SELECT *, $is_scheduled AS scheduled
 FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
                  AS full_date
       FROM dim_date),
      dim_shift)
