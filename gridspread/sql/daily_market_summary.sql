SELECT date, count(*) AS rows, avg(sbp_gbp_mwh) AS avg_sbp, min(sbp_gbp_mwh) AS min_sbp,
       max(sbp_gbp_mwh) AS max_sbp, stddev_samp(sbp_gbp_mwh) AS sd_sbp,
       avg(wind_pct) AS avg_wind_pct, avg(clean_spark_spread_gbp_mwh) AS avg_css,
       count(*) FILTER (WHERE sbp_gbp_mwh < 0) AS negative_periods
FROM fact GROUP BY date
