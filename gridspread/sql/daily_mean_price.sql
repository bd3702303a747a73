SELECT 'gas' AS commodity, date, gas_p_per_therm AS price FROM gas_daily
UNION ALL SELECT 'carbon', date, carbon_eur_per_tco2 FROM carbon_daily
