SELECT date, fuel_type, count(*) AS readings, count(*) FILTER (WHERE generation_mw IS NULL) AS null_readings,
       sum(generation_mw) AS total_mw, avg(generation_mw) AS mean_mw
FROM stg_fuel_mix GROUP BY 1, 2
