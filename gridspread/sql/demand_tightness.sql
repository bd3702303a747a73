SELECT d.date, d.settlement_period, d.mw AS demand_mw, g.mw AS generation_mw, g.mw - d.mw AS margin_mw,
       CASE WHEN g.mw <> 0 THEN d.mw * 100 / g.mw END AS demand_pct, p.sbp AS sbp_gbp_mwh
FROM (SELECT date, settlement_period, first(demand_mw ORDER BY publish_time DESC, demand_mw DESC NULLS LAST) AS mw
      FROM typed_demand GROUP BY ALL) d
LEFT JOIN (SELECT date, settlement_period, sum(unit_mw) AS mw
           FROM (SELECT date, settlement_period, bm_unit, avg(generation_mw) AS unit_mw FROM typed_fuel GROUP BY ALL)
           GROUP BY ALL) g USING (date, settlement_period)
LEFT JOIN (SELECT date, settlement_period, avg(sbp_gbp_mwh) AS sbp FROM stg_system_prices GROUP BY ALL) p
     USING (date, settlement_period)
