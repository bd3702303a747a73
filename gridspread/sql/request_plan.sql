, rng AS (SELECT min(request_day) AS lo, max(request_day) AS hi FROM feed_requests),
days AS (SELECT CAST(d AS DATE) AS request_day FROM rng, generate_series(rng.lo, rng.hi, INTERVAL 1 DAY) g(d))
SELECT feed, request_day,
       CASE feed WHEN 'system_prices' THEN 'https://feeds.example.invalid/v1/balancing/settlement/system-prices/' || strftime(request_day, '%Y-%m-%d')
                 WHEN 'fuelinst' THEN 'https://feeds.example.invalid/v1/datasets/FUELINST'
                 ELSE 'https://feeds.example.invalid/v1/datasets/INDO' END AS url,
       CASE feed WHEN 'system_prices' THEN 'format=json'
                 WHEN 'fuelinst' THEN 'settlementDateFrom=' || strftime(request_day, '%Y-%m-%d') || '&settlementDateTo=' || strftime(request_day, '%Y-%m-%d') || '&format=json'
                 ELSE 'publishDateTimeFrom=' || strftime(request_day, '%Y-%m-%d') || 'T00:00:00Z&publishDateTimeTo=' || strftime(request_day, '%Y-%m-%d') || 'T23:59:59Z&format=json' END AS query
FROM days, (VALUES ('system_prices'), ('fuelinst'), ('indo')) f(feed)
