, d AS (
    SELECT date, sum(generation_mw) AS total_mw,
           coalesce(sum(CASE WHEN upper(fuel_type) = 'WIND' THEN generation_mw END), 0.0)::DOUBLE AS wind_mw
    FROM stg_fuel_mix GROUP BY date
)
SELECT date, total_mw, wind_mw, CASE WHEN total_mw <> 0 THEN wind_mw * 100.0::DOUBLE / total_mw END AS wind_pct FROM d
