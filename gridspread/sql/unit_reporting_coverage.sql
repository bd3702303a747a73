SELECT date, upper(trim(fuel_type)) AS fuel, count(DISTINCT bm_unit) AS units, count(*) AS readings
FROM typed_fuel GROUP BY 1, 2
