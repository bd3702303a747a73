SELECT count(*) FILTER (WHERE date IS NULL OR settlement_period IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE date IS NULL OR settlement_period IS NULL) = 0 AS passed FROM stg_system_prices
