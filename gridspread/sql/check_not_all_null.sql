SELECT 'gas' AS commodity, count(*) AS days, count(gas_p_per_therm) AS priced_days, count(gas_p_per_therm) > 0 AS passed FROM gas_daily
UNION ALL
SELECT 'carbon', count(*), count(carbon_eur_per_tco2), count(carbon_eur_per_tco2) > 0 FROM carbon_daily
