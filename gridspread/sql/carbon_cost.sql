SELECT date, carbon_eur_per_tco2, (carbon_eur_per_tco2 * coalesce(eur_gbp, 0.86::DOUBLE)) * 0.36::DOUBLE AS carbon_gbp_mwh FROM dim_commodity_prices
