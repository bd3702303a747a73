SELECT date, eur_gbp FROM dim_commodity_prices
