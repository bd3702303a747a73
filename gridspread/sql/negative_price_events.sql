SELECT date, settlement_period,
       0 + round(CAST(CAST(sbp_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS sbp,
       0 + round(CAST(CAST(clean_spark_spread_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS css,
       0 + round(CAST(CAST(gas_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS gas,
       0 + round(CAST(CAST(carbon_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS carbon
FROM fact WHERE sbp_gbp_mwh < 0
ORDER BY sbp_gbp_mwh, date, settlement_period
