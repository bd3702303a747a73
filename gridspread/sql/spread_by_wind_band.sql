SELECT CAST(10 * floor(wind_pct / 10) AS INTEGER) AS wind_band, count(*) AS rows,
       avg(sbp_gbp_mwh) AS avg_sbp, avg(clean_spark_spread_gbp_mwh) AS avg_css,
       avg(CASE WHEN sbp_gbp_mwh IS NULL THEN NULL WHEN sbp_gbp_mwh < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM fact WHERE wind_pct IS NOT NULL GROUP BY 1
