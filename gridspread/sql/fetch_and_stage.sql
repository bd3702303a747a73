-- STANDALONE: reads the recorded answers only
WITH records AS (
    SELECT feed, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r
    FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY feed, request_day, url, query ORDER BY recorded_at DESC, response_id DESC) = 1
),
texts AS (
    SELECT CASE feed WHEN 'system_prices' THEN 'stg_system_prices' WHEN 'fuelinst' THEN 'stg_fuel_mix'
                     ELSE 'stg_demand_indo' END AS table_name,
           (r->>'$.settlementDate') AS day, trim(r->>'$.settlementPeriod') AS period,
           trim(CASE feed WHEN 'system_prices' THEN (r->>'$.systemBuyPrice') WHEN 'fuelinst' THEN (r->>'$.generation')
                          ELSE coalesce((r->>'$.demand'), (r->>'$.nationalDemand')) END) AS measure
    FROM records
    WHERE feed <> 'fuelinst' OR (r->>'$.fuelType') IS NOT NULL
),
numbers AS (
    SELECT table_name, CAST(substr(day, 1, 10) AS DATE) AS date,
           CASE WHEN regexp_full_match(measure, '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                THEN TRY_CAST(measure AS DOUBLE) END AS value
    FROM texts
    WHERE day IS NOT NULL AND regexp_full_match(period, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT table_name, date, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_values, sum(value) AS total_value
FROM numbers GROUP BY ALL
