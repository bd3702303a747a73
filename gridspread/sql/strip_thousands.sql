SELECT CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(strptime(date_text, '%m/%d/%Y') AS DATE) ELSE CAST(date_text AS DATE) END AS date,
       CASE WHEN regexp_full_match(trim(price_text), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
            THEN TRY_CAST(trim(price_text) AS DOUBLE) END AS price
FROM gas_quotes WHERE date_text IS NOT NULL AND date_text <> ''
