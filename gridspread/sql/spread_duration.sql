SELECT clean_spark_spread_gbp_mwh AS spread, row_number() OVER (ORDER BY clean_spark_spread_gbp_mwh DESC) AS rank_desc
FROM fact WHERE clean_spark_spread_gbp_mwh IS NOT NULL
