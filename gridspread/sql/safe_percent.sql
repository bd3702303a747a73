SELECT date, settlement_period, wind_generation_mw, total_generation_mw,
       CASE WHEN total_generation_mw <> 0 THEN wind_generation_mw * 100.0::DOUBLE / total_generation_mw END AS pct
FROM generation_totals
