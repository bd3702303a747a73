, per_call AS (
    SELECT request_id, feed, count(*) AS n FROM (
        SELECT request_id, 'system_prices' AS feed FROM price_records
        UNION ALL SELECT request_id, 'fuelinst' FROM fuel_records
        UNION ALL SELECT request_id, 'indo' FROM demand_records) GROUP BY 1, 2
), outcomes AS (
    SELECT c.request_id, c.feed, c.request_day,
           CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'error'
                WHEN envelope IS NULL THEN 'records'
                WHEN NOT coalesce(json_valid(envelope), false) OR json_type(envelope) <> 'OBJECT'
                     OR NOT list_contains(json_keys(envelope), 'data') THEN 'error'
                ELSE 'ok' END AS outcome,
           c.request_id IN (SELECT request_id FROM counting_calls) AS counts
    FROM feed_requests c
)
SELECT o.feed, o.request_day, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'error') AS failed_calls,
       coalesce(sum(p.n), 0)::BIGINT AS landed_records,
       coalesce(sum(p.n) FILTER (WHERE counts), 0)::BIGINT AS counting_records
FROM outcomes o LEFT JOIN per_call p USING (request_id, feed)
GROUP BY 1, 2
