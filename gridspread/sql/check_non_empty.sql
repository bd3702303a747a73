SELECT count(*) AS total_rows, count(*) > 0 AS passed FROM stg_system_prices
