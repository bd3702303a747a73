SELECT * FROM carbon_daily
