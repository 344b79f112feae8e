FROM $csv_records
