, src AS (
    SELECT date, gas_p_per_therm, carbon_eur_per_tco2,
        last_value(CASE WHEN gas_p_per_therm IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g_prev,
        first_value(CASE WHEN gas_p_per_therm IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS g_next,
        last_value(CASE WHEN carbon_eur_per_tco2 IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_prev,
        first_value(CASE WHEN carbon_eur_per_tco2 IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS c_next
    FROM quotes_joined
)
SELECT date,
       CASE WHEN gas_p_per_therm IS NOT NULL THEN 'quoted' WHEN g_prev IS NOT NULL THEN 'forward'
            WHEN g_next IS NOT NULL THEN 'backward' ELSE 'none' END AS gas_source,
       CASE WHEN carbon_eur_per_tco2 IS NOT NULL THEN 'quoted' WHEN c_prev IS NOT NULL THEN 'forward'
            WHEN c_next IS NOT NULL THEN 'backward' ELSE 'none' END AS carbon_source,
       CAST(date - coalesce(g_prev, g_next) AS INTEGER) AS gas_age_days,
       CAST(date - coalesce(c_prev, c_next) AS INTEGER) AS carbon_age_days
FROM src
