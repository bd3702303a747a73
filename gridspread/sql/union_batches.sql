-- STANDALONE: the three feeds' landed records by field name
SELECT *, 'system_prices' AS feed FROM price_records
UNION ALL BY NAME SELECT *, 'fuelinst' AS feed FROM fuel_records
UNION ALL BY NAME SELECT *, 'indo' AS feed FROM demand_records
