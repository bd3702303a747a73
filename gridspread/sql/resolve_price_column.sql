SELECT source_file, price_column, price_column = 'Price (EUR/MWhe)' AS per_mwh FROM carbon_header
