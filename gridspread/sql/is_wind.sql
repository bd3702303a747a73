SELECT fuel_type, count(*) AS readings, upper(fuel_type) = 'WIND' AS is_wind FROM stg_fuel_mix GROUP BY fuel_type
