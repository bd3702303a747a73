SELECT CAST(row_number() OVER (ORDER BY sbp_gbp_mwh DESC, date, settlement_period,
                               wind_pct NULLS FIRST, clean_spark_spread_gbp_mwh NULLS FIRST) AS INTEGER) AS rank,
       date, settlement_period, sbp_gbp_mwh, wind_pct, clean_spark_spread_gbp_mwh
FROM fact WHERE sbp_gbp_mwh IS NOT NULL
ORDER BY rank LIMIT 10
