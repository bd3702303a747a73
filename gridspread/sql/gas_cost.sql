SELECT date, gas_p_per_therm, (gas_p_per_therm / 100.0::DOUBLE) / 0.0293071::DOUBLE AS gas_gbp_mwh FROM dim_commodity_prices
