(WITH lines AS (FROM $csv_lines),
 cells AS (
     SELECT record.file_id, record.row_no,
            unnest(header.fields) AS name, unnest(record.fields) AS cell
     FROM lines record JOIN lines header ON header.file_id = record.file_id AND header.row_no = 0
     WHERE record.row_no > 0),
 typed AS (
     SELECT file_id, row_no, name,
            if(cell IN $null_markers, NULL, cell) AS words,
            if(regexp_full_match(cell, '-?[0-9]+(\.0)?'), try_cast(cell AS INT), NULL) AS number
     FROM cells)
 SELECT file_id, row_no,
        max(words) FILTER (name = 'Date') AS prod_date,
        max(words) FILTER (name = 'Machine_ID') AS machine_id,
        max(words) FILTER (name = 'Machine_Name') AS machine_name,
        max(words) FILTER (name = 'Machine_Type') AS machine_type,
        max(number) FILTER (name = 'Theoretical_Max_Output') AS theoretical_max_output,
        max(words) FILTER (name = 'Shift') AS shift_name,
        max(number) FILTER (name = 'Planned_Time_Min') AS planned_time_min,
        max(number) FILTER (name = 'Run_Time_Min') AS run_time_min,
        max(number) FILTER (name = 'Downtime_Min') AS downtime_min,
        max(words) FILTER (name = 'Downtime_Reason') AS downtime_reason,
        max(number) FILTER (name = 'Actual_Output_Units') AS actual_output_units,
        max(number) FILTER (name = 'Good_Units') AS good_units,
        max(number) FILTER (name = 'Defective_Units') AS defective_units
 FROM typed
 GROUP BY file_id, row_no)
