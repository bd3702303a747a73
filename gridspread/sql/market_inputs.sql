-- Shared chain of the market queries, as DuckDB common table expressions.
counting_calls AS (
    SELECT * FROM (
        SELECT c.*, row_number() OVER (
            PARTITION BY feed, request_day, query ORDER BY fetched_at DESC, request_id DESC) AS rk
        FROM feed_requests c)
    WHERE rk = 1
),
num_price AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p_num,
        CASE WHEN regexp_full_match(trim(system_buy_price), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(system_buy_price) AS DOUBLE) END AS sbp,
        CASE WHEN regexp_full_match(trim(system_sell_price), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(system_sell_price) AS DOUBLE) END AS ssp
    FROM price_records r
    WHERE r.request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'system_prices')
),
stg_system_prices AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date,
           CAST(p_num AS INTEGER) AS settlement_period,
           sbp AS sbp_gbp_mwh, ssp AS ssp_gbp_mwh
    FROM num_price
    WHERE settlement_date IS NOT NULL AND p_num IS NOT NULL AND NOT isinf(p_num)
),
num_fuel AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p_num,
        CASE WHEN regexp_full_match(trim(generation), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(generation) AS DOUBLE) END AS gen
    FROM fuel_records r
    WHERE r.request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'fuelinst')
),
typed_fuel AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date,
           CAST(p_num AS INTEGER) AS settlement_period,
           fuel_type, gen AS generation_mw, generation,
           record_id, request_id, bm_unit, publish_time, start_time
    FROM num_fuel
    WHERE settlement_date IS NOT NULL AND p_num IS NOT NULL AND NOT isinf(p_num) AND fuel_type IS NOT NULL
),
stg_fuel_mix AS (
    SELECT date, settlement_period, fuel_type, generation_mw FROM typed_fuel
),
num_demand AS (
    SELECT r.*,
        CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p_num,
        CASE WHEN demand IS NOT NULL THEN
                CASE WHEN regexp_full_match(trim(demand), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                     THEN TRY_CAST(trim(demand) AS DOUBLE) END
             ELSE
                CASE WHEN regexp_full_match(trim(national_demand), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                     THEN TRY_CAST(trim(national_demand) AS DOUBLE) END
        END AS dmw
    FROM demand_records r
    WHERE r.request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'indo')
),
typed_demand AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date,
           CAST(p_num AS INTEGER) AS settlement_period, dmw AS demand_mw, publish_time,
           demand, national_demand
    FROM num_demand
    WHERE settlement_date IS NOT NULL AND p_num IS NOT NULL AND NOT isinf(p_num)
),
stg_demand_indo AS (
    SELECT date, settlement_period, demand_mw FROM typed_demand
),
gas_split AS (
    SELECT source_file, line_no,
           list_transform(regexp_extract_all(replace(line, chr(65279), ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: replace(regexp_replace(f, '^\s*"(.*)"\s*$', '\1'), '""', '"')) AS fields
    FROM gas_lines
),
gas_header AS (
    SELECT source_file,
           list_position(list_transform(fields, lambda h: trim(h)), 'Date') AS date_pos,
           list_position(list_transform(fields, lambda h: trim(h)), 'Price') AS price_pos
    FROM gas_split WHERE line_no = 1
),
gas_quotes AS (
    SELECT trim(s.fields[h.date_pos]) AS date_text,
           replace(s.fields[h.price_pos], ',', '') AS price_text
    FROM gas_split s JOIN gas_header h USING (source_file)
    WHERE s.line_no > 1
),
gas_daily AS (
    SELECT CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(strptime(date_text, '%m/%d/%Y') AS DATE)
                ELSE CAST(date_text AS DATE) END AS date,
           avg(CASE WHEN regexp_full_match(trim(price_text), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                    THEN TRY_CAST(trim(price_text) AS DOUBLE) END) AS gas_p_per_therm
    FROM gas_quotes
    WHERE date_text IS NOT NULL AND date_text <> ''
    GROUP BY 1
),
carbon_split AS (
    SELECT source_file, line_no,
           list_transform(regexp_extract_all(replace(line, chr(65279), ''), '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                          lambda f: replace(regexp_replace(f, '^\s*"(.*)"\s*$', '\1'), '""', '"')) AS fields
    FROM carbon_lines
),
carbon_header AS (
    SELECT source_file, hdr,
           CASE WHEN list_contains(hdr, 'Price (EUR/t)') THEN 'Price (EUR/t)'
                WHEN list_contains(hdr, 'Price (EUR/tonne)') THEN 'Price (EUR/tonne)'
                WHEN list_contains(hdr, 'Price (EUR/MWhe)') THEN 'Price (EUR/MWhe)'
                WHEN list_contains(hdr, 'Price') THEN 'Price' END AS price_column
    FROM (SELECT source_file, list_transform(fields, lambda h: trim(h)) AS hdr FROM carbon_split WHERE line_no = 1)
),
carbon_quotes AS (
    SELECT trim(s.fields[list_position(h.hdr, 'Date')]) AS date_text,
           s.fields[list_position(h.hdr, h.price_column)] AS price_text
    FROM carbon_split s JOIN carbon_header h USING (source_file)
    WHERE s.line_no > 1
),
carbon_daily AS (
    SELECT CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(strptime(date_text, '%m/%d/%Y') AS DATE)
                ELSE CAST(date_text AS DATE) END AS date,
           avg(CASE WHEN regexp_full_match(trim(price_text), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                    THEN TRY_CAST(trim(price_text) AS DOUBLE) END) AS carbon_eur_per_tco2
    FROM carbon_quotes
    WHERE date_text IS NOT NULL AND date_text <> ''
    GROUP BY 1
),
quotes_joined AS (
    SELECT coalesce(g.date, c.date) AS date, g.gas_p_per_therm, c.carbon_eur_per_tco2
    FROM gas_daily g FULL OUTER JOIN carbon_daily c ON g.date = c.date
),
dim_commodity_prices AS (
    SELECT date,
        coalesce(last_value(gas_p_per_therm IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 first_value(gas_p_per_therm IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS gas_p_per_therm,
        coalesce(last_value(carbon_eur_per_tco2 IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                 first_value(carbon_eur_per_tco2 IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS carbon_eur_per_tco2,
        0.86::DOUBLE AS eur_gbp
    FROM quotes_joined
),
generation_totals AS (
    SELECT date, settlement_period,
           sum(generation_mw) AS total_generation_mw,
           coalesce(sum(CASE WHEN upper(fuel_type) = 'WIND' THEN generation_mw END), 0.0)::DOUBLE AS wind_generation_mw
    FROM stg_fuel_mix GROUP BY 1, 2
),
wind_share AS (
    SELECT date, settlement_period,
           CASE WHEN total_generation_mw <> 0 THEN (wind_generation_mw * 100.0::DOUBLE) / total_generation_mw END AS wind_pct
    FROM generation_totals
),
fact AS (
    SELECT p.date, p.settlement_period, p.sbp_gbp_mwh, p.ssp_gbp_mwh, w.wind_pct,
           (c.gas_p_per_therm / 100.0::DOUBLE) / 0.0293071::DOUBLE AS gas_gbp_mwh,
           (c.carbon_eur_per_tco2 * coalesce(c.eur_gbp, 0.86::DOUBLE)) * 0.36::DOUBLE AS carbon_gbp_mwh,
           p.sbp_gbp_mwh - ((c.gas_p_per_therm / 100.0::DOUBLE) / 0.0293071::DOUBLE) * 1.9::DOUBLE AS spark_spread_gbp_mwh,
           (p.sbp_gbp_mwh - ((c.gas_p_per_therm / 100.0::DOUBLE) / 0.0293071::DOUBLE) * 1.9::DOUBLE)
             - (c.carbon_eur_per_tco2 * coalesce(c.eur_gbp, 0.86::DOUBLE)) * 0.36::DOUBLE AS clean_spark_spread_gbp_mwh
    FROM stg_system_prices p
    LEFT JOIN wind_share w ON p.date = w.date AND p.settlement_period = w.settlement_period
    LEFT JOIN dim_commodity_prices c ON p.date = c.date
),
