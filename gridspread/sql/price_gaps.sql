, days AS (
    SELECT CAST(unnest(generate_series(min(request_day), max(request_day), INTERVAL 1 DAY)) AS DATE) AS date
    FROM feed_requests WHERE feed = 'system_prices'
),
sized AS (
    SELECT date, CASE WHEN dayofweek(date) = 0 AND day(date) >= 25 AND month(date) = 3 THEN 46
                      WHEN dayofweek(date) = 0 AND day(date) >= 25 AND month(date) = 10 THEN 50 ELSE 48 END AS n
    FROM days
)
SELECT s.date, s.n AS expected_periods, CAST(list(p.period ORDER BY p.period) AS INTEGER[]) AS missing_periods,
       'https://feeds.example.invalid/v1/balancing/settlement/system-prices/' || s.date AS url, 'format=json' AS query
FROM sized s JOIN (SELECT unnest(range(1, 51)) AS period) p ON p.period <= s.n
WHERE NOT EXISTS (FROM stg_system_prices t WHERE t.date = s.date AND t.settlement_period = p.period)
GROUP BY s.date, s.n
