SELECT * FROM gas_daily
