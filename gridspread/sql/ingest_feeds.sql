SELECT 'stg_system_prices' AS table_name, (SELECT count(*) FROM stg_system_prices) AS row_count
UNION ALL SELECT 'stg_fuel_mix', (SELECT count(*) FROM stg_fuel_mix)
UNION ALL SELECT 'stg_demand_indo', (SELECT count(*) FROM stg_demand_indo)
