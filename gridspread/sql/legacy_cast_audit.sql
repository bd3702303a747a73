-- STANDALONE: over the legacy tables only
WITH vals AS (
    SELECT 'system_prices' AS table_name, 'system_buy_price' AS column_name, system_buy_price AS v FROM system_prices
    UNION ALL SELECT 'system_prices', 'system_sell_price', system_sell_price FROM system_prices
    UNION ALL SELECT 'fuel_mix', 'generation', generation FROM fuel_mix
    UNION ALL SELECT 'demand_indo', 'demand', demand FROM demand_indo
    UNION ALL SELECT 'commodity_prices', 'gas_p_therm', gas_p_therm FROM commodity_prices
    UNION ALL SELECT 'commodity_prices', 'carbon_eur_mwh', carbon_eur_mwh FROM commodity_prices
), st AS (
    SELECT table_name, column_name, v,
           regexp_extract(v, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 0) AS prefix
    FROM vals
)
SELECT table_name, column_name, count(*) AS "values",
       count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v IS NOT NULL AND prefix = '') AS zero_from_text,
       count(*) FILTER (WHERE v IS NOT NULL AND prefix <> '' AND rtrim(substr(v, length(prefix) + 1)) <> '') AS truncated
FROM st GROUP BY 1, 2
