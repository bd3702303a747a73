SELECT 'stg_system_prices' AS table_name, count(*) AS row_count FROM stg_system_prices
