SELECT *, (SELECT count(*) FROM stg_fuel_mix) AS total_rows FROM stg_fuel_mix
ORDER BY date NULLS FIRST, settlement_period NULLS FIRST, fuel_type NULLS FIRST, generation_mw NULLS FIRST LIMIT 5
