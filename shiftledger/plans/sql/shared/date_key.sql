strftime($real_date, '%Y%m%d')::BIGINT
