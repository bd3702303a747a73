SELECT strftime(date, '%Y-%m') AS month,
       count(clean_spark_spread_gbp_mwh) AS priced_periods,
       count(*) FILTER (WHERE clean_spark_spread_gbp_mwh > 0) AS running_periods,
       coalesce(sum(CASE WHEN clean_spark_spread_gbp_mwh > 0 THEN clean_spark_spread_gbp_mwh * 0.5 END), 0.0)::DOUBLE AS margin_gbp_per_mw
FROM fact GROUP BY 1
