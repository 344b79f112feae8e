SELECT DISTINCT $date_key AS date_key, full_date, day(full_date)::INT AS day_num,
       month(full_date)::INT AS month_num, monthname(full_date) AS month_name,
       quarter(full_date)::INT AS quarter_num, year(full_date)::INT AS year_num,
       week(full_date)::INT AS week_num, isodow(full_date)::INT AS weekday_num,
       dayname(full_date) AS weekday_name
FROM $dated_records
WHERE full_date IS NOT NULL
