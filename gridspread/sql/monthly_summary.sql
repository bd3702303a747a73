SELECT strftime(date, '%Y-%m') AS month,
       round(CAST(CAST(avg(sbp_gbp_mwh) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_sbp,
       round(CAST(CAST(avg(wind_pct) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_wind_pct,
       round(CAST(CAST(avg(clean_spark_spread_gbp_mwh) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_css
FROM fact GROUP BY 1 ORDER BY 1
