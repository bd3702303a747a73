SELECT 1 AS step_no, 'ingest_feeds' AS step,
       (SELECT count(*) FROM stg_system_prices) + (SELECT count(*) FROM stg_fuel_mix) + (SELECT count(*) FROM stg_demand_indo) AS row_count
UNION ALL SELECT 2, 'commodity_dimension', (SELECT count(*) FROM dim_commodity_prices)
UNION ALL SELECT 3, 'publish_fact', (SELECT count(*) FROM fact)
UNION ALL SELECT 4, 'publish_analysis_views',
       (SELECT count(*) FROM fact WHERE sbp_gbp_mwh IS NOT NULL) + (SELECT count(*) FROM fact WHERE sbp_gbp_mwh < 0) + 1
