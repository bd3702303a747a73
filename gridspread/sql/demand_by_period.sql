SELECT date, settlement_period,
       first(demand_mw ORDER BY publish_time DESC, demand_mw DESC NULLS LAST) AS demand_mw,
       count(*) AS publishes, max(publish_time) AS last_publish
FROM typed_demand GROUP BY 1, 2
