SELECT f.date, f.settlement_period, f.fuel, f.mw AS generation_mw,
       CASE WHEN t.total_generation_mw <> 0 THEN f.mw * 100 / t.total_generation_mw END AS share_pct
FROM (SELECT date, settlement_period, upper(trim(fuel_type)) AS fuel, sum(generation_mw) AS mw
      FROM stg_fuel_mix GROUP BY ALL) f
JOIN generation_totals t USING (date, settlement_period)
