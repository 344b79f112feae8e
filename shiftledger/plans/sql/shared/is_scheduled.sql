(isodow(full_date) < 6 OR (isodow(full_date) = 6 AND shift_name <> 'Night'))
