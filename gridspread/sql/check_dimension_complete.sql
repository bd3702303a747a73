SELECT count(*) AS rows, count(*) FILTER (WHERE gas_p_per_therm IS NULL) AS null_gas,
       count(*) FILTER (WHERE carbon_eur_per_tco2 IS NULL) AS null_carbon,
       count(*) > 0 AND count(*) FILTER (WHERE gas_p_per_therm IS NULL) = 0
         AND count(*) FILTER (WHERE carbon_eur_per_tco2 IS NULL) = 0 AS passed
FROM dim_commodity_prices
