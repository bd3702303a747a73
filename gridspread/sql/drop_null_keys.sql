SELECT * FROM price_records
WHERE request_id IN (SELECT request_id FROM counting_calls WHERE feed = 'system_prices')
  AND settlement_date IS NOT NULL AND settlement_period IS NOT NULL
