-- STANDALONE: distinct settlement-date texts and their dates
SELECT text, TRY_CAST(regexp_extract(text, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS date FROM (
    SELECT DISTINCT text FROM (SELECT settlement_date AS text FROM price_records UNION ALL
        SELECT settlement_date FROM fuel_records UNION ALL SELECT settlement_date FROM demand_records))
