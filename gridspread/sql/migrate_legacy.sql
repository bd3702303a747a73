-- STANDALONE: every legacy row is migrated
SELECT 'stg_system_prices' AS table_name, (SELECT count(*) FROM system_prices) AS row_count
UNION ALL SELECT 'stg_fuel_mix', (SELECT count(*) FROM fuel_mix)
UNION ALL SELECT 'stg_demand_indo', (SELECT count(*) FROM demand_indo)
UNION ALL SELECT 'dim_commodity_prices', (SELECT count(*) FROM commodity_prices)
