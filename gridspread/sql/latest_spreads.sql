SELECT * FROM (
    SELECT date, settlement_period, sbp_gbp_mwh, spark_spread_gbp_mwh, clean_spark_spread_gbp_mwh
    FROM fact ORDER BY date DESC NULLS LAST, settlement_period DESC NULLS LAST, sbp_gbp_mwh DESC NULLS LAST
    LIMIT 10)
ORDER BY date, settlement_period, sbp_gbp_mwh NULLS FIRST
