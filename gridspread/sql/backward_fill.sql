SELECT date, gas_p_per_therm, carbon_eur_per_tco2 FROM dim_commodity_prices
