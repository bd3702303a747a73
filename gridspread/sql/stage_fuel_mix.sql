SELECT * FROM stg_fuel_mix
