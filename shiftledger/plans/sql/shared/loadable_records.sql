(SELECT * FROM $dated_records WHERE $load_outcome = 'loaded')
