SELECT CAST(floor((epoch_us(timezone('Europe/London', CAST(date AS TIMESTAMP))) + (settlement_period - 1) * CAST(1800000000 AS BIGINT)
                   - epoch_us(publish_time)) / 3600000000) AS BIGINT) AS lead_hours,
       count(*) AS forecasts, avg(final_mw - demand_mw) AS mean_change_mw, avg(abs(final_mw - demand_mw)) AS mean_abs_change_mw
FROM typed_demand
JOIN (SELECT date, settlement_period, first(demand_mw ORDER BY publish_time DESC, demand_mw DESC NULLS LAST) AS final_mw
      FROM typed_demand GROUP BY ALL) USING (date, settlement_period)
WHERE demand_mw IS NOT NULL AND final_mw IS NOT NULL
GROUP BY 1
