SELECT date, settlement_period, spark_spread_gbp_mwh, carbon_gbp_mwh, clean_spark_spread_gbp_mwh FROM fact
