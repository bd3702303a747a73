SELECT * FROM dim_commodity_prices
