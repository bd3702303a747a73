SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE c.gas_p_per_therm IS NULL) AS missing_gas,
       count(*) FILTER (WHERE c.carbon_eur_per_tco2 IS NULL) AS missing_carbon
FROM stg_system_prices p LEFT JOIN dim_commodity_prices c ON p.date = c.date
