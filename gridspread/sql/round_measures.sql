SELECT date, settlement_period, strftime(date, '%Y-%m') AS month,
       0 + round(CAST(CAST(sbp_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS sbp_gbp_mwh,
       0 + round(CAST(CAST(ssp_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS ssp_gbp_mwh,
       0 + round(CAST(CAST(wind_pct AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS wind_pct,
       0 + round(CAST(CAST(gas_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS gas_gbp_mwh,
       0 + round(CAST(CAST(carbon_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS carbon_gbp_mwh,
       0 + round(CAST(CAST(spark_spread_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS spark_spread_gbp_mwh,
       0 + round(CAST(CAST(clean_spark_spread_gbp_mwh AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS clean_spark_spread_gbp_mwh
FROM fact
