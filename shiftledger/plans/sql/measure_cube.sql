SELECT coalesce(machine_type, '(all)') AS machine_type, coalesce(shift_name, '(all)') AS shift_name,
       coalesce(year_month, '(all)') AS year_month, $measure_sums, $every_ratio
FROM $wide_facts wide
GROUP BY CUBE (wide.machine_type, wide.shift_name, wide.year_month)
HAVING count(*) > 0
