, pr AS (
    SELECT r.* FROM price_records r WHERE request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'system_prices')
), fr AS (
    SELECT r.* FROM fuel_records r WHERE request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'fuelinst')
), dr AS (
    SELECT r.*, CASE WHEN demand IS NOT NULL THEN demand ELSE national_demand END AS dtext
    FROM demand_records r WHERE request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'indo')
), marked AS (
    SELECT 'system_prices' AS feed, settlement_date, settlement_period, false AS extra_drop,
           [system_buy_price, system_sell_price] AS measures FROM pr
    UNION ALL
    SELECT 'fuelinst', settlement_date, settlement_period, fuel_type IS NULL, [generation] FROM fr
    UNION ALL
    SELECT 'indo', settlement_date, settlement_period, false, [dtext] FROM dr
), typed AS (
    SELECT feed, settlement_date, extra_drop, measures,
        CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
             THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p
    FROM marked
), flags AS (
    SELECT feed,
           settlement_date IS NULL OR p IS NULL OR isinf(p) OR abs(p) >= 2147483648 OR extra_drop AS dropped,
           (settlement_date IS NOT NULL AND TRY_CAST(regexp_extract(settlement_date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) IS NULL)
             OR coalesce(NOT isinf(p) AND p <> floor(p), false) AS failing,
           len(list_filter(measures, lambda m: m IS NOT NULL AND NOT coalesce(
               regexp_full_match(trim(m), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
               AND TRY_CAST(trim(m) AS DOUBLE) IS NOT NULL, false))) AS junk
    FROM typed
)
SELECT f.feed, coalesce(count(flags.feed), 0) AS records,
       count(*) FILTER (WHERE dropped) AS dropped_records,
       count(*) FILTER (WHERE failing) AS failing_records,
       coalesce(sum(junk) FILTER (WHERE NOT dropped), 0)::BIGINT AS junk_values
FROM (VALUES ('system_prices'), ('fuelinst'), ('indo')) f(feed) LEFT JOIN flags USING (feed)
GROUP BY f.feed
