SELECT p.date, p.settlement_period, coalesce(c.eur_gbp, 0.86::DOUBLE) AS eur_gbp
FROM stg_system_prices p LEFT JOIN dim_commodity_prices c USING (date)
