-- STANDALONE: distinct measure texts and their numbers
SELECT text, CASE WHEN regexp_full_match(trim(text), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                  THEN TRY_CAST(trim(text) AS DOUBLE) END AS value
FROM (SELECT DISTINCT text FROM (
    SELECT system_buy_price AS text FROM price_records UNION ALL SELECT system_sell_price FROM price_records
    UNION ALL SELECT generation FROM fuel_records UNION ALL SELECT demand FROM demand_records
    UNION ALL SELECT national_demand FROM demand_records))
