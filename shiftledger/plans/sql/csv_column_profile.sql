WITH lines AS (FROM $csv_lines),
cells AS (
    SELECT file_id, row_no, column_name, fields[position] AS cell
    FROM lines JOIN (SELECT file_id, unnest(fields) AS column_name,
                            generate_subscripts(fields, 1) AS position
                     FROM lines WHERE row_no = 0) USING (file_id)),
typed AS (
    SELECT unnest([file_id::VARCHAR, '(all)']) AS delivery, row_no, column_name,
           CASE WHEN row_no = 0 OR cell IN $null_markers THEN NULL
                WHEN column_name NOT IN (
                    'Theoretical_Max_Output', 'Planned_Time_Min', 'Run_Time_Min', 'Downtime_Min',
                    'Actual_Output_Units', 'Good_Units', 'Defective_Units') THEN cell
                WHEN regexp_full_match(cell, '-?[0-9]+(\.0)?') THEN try_cast(cell AS INT)::VARCHAR
           END AS value
    FROM cells),
bounds(column_name, low, high) AS (
    VALUES ('Planned_Time_Min', 400, 500), ('Downtime_Min', 0, 480), ('Run_Time_Min', 0, 480),
           ('Good_Units', 0, 500), ('Defective_Units', 0, 500))
SELECT delivery, column_name, count(*) FILTER (row_no > 0) AS records,
       (count(*) OVER (PARTITION BY delivery))::INT AS header_columns,
       count(*) FILTER (row_no > 0 AND value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values,
       if(low IS NULL, NULL, count(*) FILTER (try_cast(value AS INT) NOT BETWEEN low AND high))
           AS out_of_range
FROM typed LEFT JOIN bounds USING (column_name)
GROUP BY delivery, column_name, low
