WITH lines AS (FROM $csv_lines),
headers AS (SELECT file_id, fields AS names FROM lines WHERE row_no = 0),
ragged AS (
    SELECT file_id, count(*) AS n
    FROM lines JOIN headers USING (file_id) WHERE len(fields) <> len(names) GROUP BY file_id),
contents AS (
    SELECT file_id, count(*) AS n, count(DISTINCT (prod_date, machine_id, shift_name)) AS keys,
           min($real_date) AS first_date, max($real_date) AS last_date
    FROM $csv_records GROUP BY file_id)
SELECT file_id, coalesce(contents.n, 0) AS records, coalesce(len(names), 0)::INT AS header_columns,
       13 - len(list_intersect(coalesce(names, []), [
           'Date', 'Machine_ID', 'Machine_Name', 'Machine_Type', 'Theoretical_Max_Output', 'Shift',
           'Planned_Time_Min', 'Run_Time_Min', 'Downtime_Min', 'Downtime_Reason',
           'Actual_Output_Units', 'Good_Units', 'Defective_Units']))::INT AS missing_core_columns,
       coalesce(ragged.n, 0) AS ragged_records, coalesce(contents.n - keys, 0) AS surplus_records,
       first_date, last_date,
       nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) AS same_text_as,
       file_id < max(file_id) OVER (PARTITION BY file_name) AS superseded
FROM export_files
LEFT JOIN headers USING (file_id)
LEFT JOIN ragged USING (file_id)
LEFT JOIN contents USING (file_id)
