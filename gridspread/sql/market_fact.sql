SELECT * FROM fact ORDER BY date, settlement_period
