-- STANDALONE: constraint counts of the four migration targets
WITH m_system_prices AS (SELECT CASE WHEN regexp_matches(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, CASE WHEN settlement_period IS NOT NULL THEN TRY_CAST(CASE WHEN regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) AS BIGINT) END AS INTEGER) END AS settlement_period, CASE WHEN system_buy_price IS NOT NULL THEN CASE WHEN regexp_extract(system_buy_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(system_buy_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS sbp_gbp_mwh, CASE WHEN system_sell_price IS NOT NULL THEN CASE WHEN regexp_extract(system_sell_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(system_sell_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS ssp_gbp_mwh FROM system_prices),
m_fuel_mix AS (SELECT CASE WHEN regexp_matches(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, CASE WHEN settlement_period IS NOT NULL THEN TRY_CAST(CASE WHEN regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) AS BIGINT) END AS INTEGER) END AS settlement_period, fuel_type, CASE WHEN generation IS NOT NULL THEN CASE WHEN regexp_extract(generation, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(generation, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS generation_mw FROM fuel_mix),
m_demand AS (SELECT CASE WHEN regexp_matches(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, CASE WHEN settlement_period IS NOT NULL THEN TRY_CAST(CASE WHEN regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) AS BIGINT) END AS INTEGER) END AS settlement_period, CASE WHEN demand IS NOT NULL THEN CASE WHEN regexp_extract(demand, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(demand, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS demand_mw FROM demand_indo),
m_commodity_prices AS (SELECT CASE WHEN regexp_matches(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, CASE WHEN gas_p_therm IS NOT NULL THEN CASE WHEN regexp_extract(gas_p_therm, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(gas_p_therm, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS gas_p_per_therm, CASE WHEN carbon_eur_mwh IS NOT NULL THEN CASE WHEN regexp_extract(carbon_eur_mwh, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(carbon_eur_mwh, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS carbon_eur_per_tco2, 0.86::DOUBLE AS eur_gbp FROM commodity_prices)
SELECT *, null_violations = 0 AND key_violations = 0 AS passed FROM (
SELECT 'stg_system_prices' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL OR settlement_period IS NULL) AS null_violations, 0::BIGINT AS key_violations
FROM m_system_prices
UNION ALL
SELECT 'stg_fuel_mix', count(*), count(*) FILTER (WHERE date IS NULL OR settlement_period IS NULL OR fuel_type IS NULL), 0
FROM m_fuel_mix
UNION ALL
SELECT 'stg_demand_indo', count(*), count(*) FILTER (WHERE date IS NULL OR settlement_period IS NULL), 0 FROM m_demand
UNION ALL
SELECT 'dim_commodity_prices', count(*),
       count(*) FILTER (WHERE date IS NULL OR gas_p_per_therm IS NULL OR carbon_eur_per_tco2 IS NULL),
       (SELECT count(*) FROM (SELECT date FROM m_commodity_prices WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1))
FROM m_commodity_prices
)
