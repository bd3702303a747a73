SELECT request_id, feed, request_day,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'error'
            WHEN envelope IS NULL THEN 'records'
            WHEN NOT coalesce(json_valid(envelope), false) OR json_type(envelope) <> 'OBJECT'
                 OR NOT list_contains(json_keys(envelope), 'data') THEN 'error'
            WHEN json_type(envelope, '$.data') = 'NULL' OR json_extract(envelope, '$.data')::VARCHAR = '[]' THEN 'empty'
            ELSE 'records' END AS outcome
FROM counting_calls
