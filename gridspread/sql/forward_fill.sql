SELECT date,
       last_value(gas_p_per_therm IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gas_p_per_therm,
       last_value(carbon_eur_per_tco2 IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carbon_eur_per_tco2
FROM quotes_joined
