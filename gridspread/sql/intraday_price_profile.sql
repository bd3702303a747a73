SELECT settlement_period, count(DISTINCT date) AS days, count(*) AS rows,
       avg(sbp_gbp_mwh) AS avg_sbp, avg(clean_spark_spread_gbp_mwh) AS avg_css, avg(wind_pct) AS avg_wind_pct
FROM fact GROUP BY settlement_period
