SELECT count(*) FILTER (WHERE settlement_period IS NULL OR settlement_period NOT BETWEEN 1 AND 50) AS bad_period_rows,
       count(*) FILTER (WHERE settlement_period IS NULL OR settlement_period NOT BETWEEN 1 AND 50) = 0 AS passed
FROM stg_system_prices
