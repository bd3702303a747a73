-- STANDALONE: distinct settlement-period texts and their periods
SELECT text, CASE WHEN p IS NOT NULL AND NOT isinf(p) AND abs(p) < 2147483648 THEN CAST(p AS INTEGER) END AS settlement_period
FROM (SELECT text, CASE WHEN regexp_full_match(trim(text), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                        THEN TRY_CAST(trim(text) AS DOUBLE) END AS p
      FROM (SELECT DISTINCT text FROM (SELECT settlement_period AS text FROM price_records UNION ALL
            SELECT settlement_period FROM fuel_records UNION ALL SELECT settlement_period FROM demand_records)))
