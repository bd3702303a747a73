SELECT p.*, c.gas_p_per_therm, c.carbon_eur_per_tco2, c.eur_gbp FROM stg_system_prices p LEFT JOIN dim_commodity_prices c USING (date)
