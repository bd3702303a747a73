SELECT * FROM stg_fuel_mix WHERE fuel_type IN ('WIND', 'Wind', 'CCGT')
