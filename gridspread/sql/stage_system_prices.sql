SELECT * FROM stg_system_prices
