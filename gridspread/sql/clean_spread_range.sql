SELECT min(clean_spark_spread_gbp_mwh) AS min_css, max(clean_spark_spread_gbp_mwh) AS max_css,
       round(CAST(CAST(avg(clean_spark_spread_gbp_mwh) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS avg_css
FROM fact
