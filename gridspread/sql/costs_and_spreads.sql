SELECT date, settlement_period, 0.86::DOUBLE AS eur_gbp, gas_gbp_mwh, carbon_gbp_mwh, spark_spread_gbp_mwh, clean_spark_spread_gbp_mwh FROM fact
