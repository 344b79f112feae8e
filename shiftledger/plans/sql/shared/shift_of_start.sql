shift_start::DATE AS full_date,
CASE hour(shift_start) WHEN 6 THEN 'Morning' WHEN 14 THEN 'Afternoon' ELSE 'Night' END AS shift_name
