SELECT 'price_duration' AS view_name, (SELECT count(*) FROM fact WHERE sbp_gbp_mwh IS NOT NULL) AS row_count
UNION ALL SELECT 'negative_price_events', (SELECT count(*) FROM fact WHERE sbp_gbp_mwh < 0)
UNION ALL SELECT 'carbon_quartiles', 1
