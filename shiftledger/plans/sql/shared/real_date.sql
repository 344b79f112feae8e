CASE WHEN regexp_full_match(prod_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND prod_date >= '0001'
     THEN try_cast(prod_date AS DATE) END
