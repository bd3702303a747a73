SELECT date, settlement_period, sbp_gbp_mwh, gas_gbp_mwh, spark_spread_gbp_mwh FROM fact
