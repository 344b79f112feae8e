(SELECT *, strftime(full_date, '%Y-%m') AS year_month
 FROM $rated_facts
 JOIN dim_date USING (date_key)
 JOIN dim_shift USING (shift_sk)
 JOIN dim_downtime_reason USING (reason_sk))
