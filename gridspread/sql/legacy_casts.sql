-- STANDALONE: legacy system-price texts beside their lenient casts
SELECT settlement_date, CASE WHEN regexp_matches(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, settlement_period, CASE WHEN settlement_period IS NOT NULL THEN TRY_CAST(CASE WHEN regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(settlement_period, '^ *([+-]?[0-9]+)', 1) AS BIGINT) END AS INTEGER) END AS period, system_buy_price, CASE WHEN system_buy_price IS NOT NULL THEN CASE WHEN regexp_extract(system_buy_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(system_buy_price, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS sbp FROM system_prices
