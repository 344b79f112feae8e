SELECT file_name, file_id, row_no, $core_fields
FROM $csv_records
JOIN (SELECT file_name, max(file_id) AS file_id FROM export_files GROUP BY file_name) USING (file_id)
