SELECT p.*, w.wind_pct FROM stg_system_prices p LEFT JOIN wind_share w USING (date, settlement_period)
