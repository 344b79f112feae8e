(SELECT *, $real_date AS full_date FROM production_records)
