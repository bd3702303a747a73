-- STANDALONE: legacy casts of one table
SELECT CASE WHEN regexp_matches(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$') AND TRY_CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) IS NOT NULL THEN CAST(TRY_CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 1) AS DATE) + CAST(floor((CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) = '' THEN 0 ELSE CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 2) AS INTEGER) * 60 + CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 3) AS INTEGER) END - CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '' THEN 0 ELSE (CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 7) AS INTEGER) * 60 + CAST(regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 8) AS INTEGER)) * CASE WHEN regexp_extract(price_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([01][0-9]|2[0-3]):([0-5][0-9])(?::([0-5][0-9])(?:\.[0-9]+)?)?(Z|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))?)?$', 6) = '-' THEN -1 ELSE 1 END END) / 1440.0) AS INTEGER) AS DATE) END AS date, CASE WHEN gas_p_therm IS NOT NULL THEN CASE WHEN regexp_extract(gas_p_therm, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(gas_p_therm, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS gas_p_per_therm, CASE WHEN carbon_eur_mwh IS NOT NULL THEN CASE WHEN regexp_extract(carbon_eur_mwh, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0::DOUBLE ELSE TRY_CAST(regexp_extract(carbon_eur_mwh, '^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END END AS carbon_eur_per_tco2, 0.86::DOUBLE AS eur_gbp FROM commodity_prices
