-- STANDALONE: reads records of all calls, not only of those that count
WITH demand AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date, CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS period, publish_time,
           CASE WHEN demand IS NOT NULL THEN CASE WHEN regexp_full_match(trim(demand), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN TRY_CAST(trim(demand) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(trim(national_demand), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN TRY_CAST(trim(national_demand) AS DOUBLE) END END AS mw
    FROM demand_records
),
forecasts AS (
    SELECT date, CAST(period AS INTEGER) AS settlement_period, publish_time, max(mw) AS demand_mw
    FROM demand WHERE date IS NOT NULL AND period IS NOT NULL AND NOT isinf(period) GROUP BY ALL
),
prices AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date, CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS period, landed_at, request_id,
           CASE WHEN regexp_full_match(trim(system_buy_price), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)') THEN TRY_CAST(trim(system_buy_price) AS DOUBLE) END AS sbp
    FROM price_records
),
known AS (
    SELECT f.date, f.settlement_period, f.publish_time,
           max(struct_pack(date := p.date, landed_at := p.landed_at, request_id := p.request_id, sbp := p.sbp)) AS best
    FROM forecasts f JOIN prices p ON p.period = f.settlement_period AND p.landed_at <= f.publish_time
    WHERE p.sbp IS NOT NULL AND p.date IS NOT NULL GROUP BY ALL
)
SELECT f.date, f.settlement_period, f.publish_time, f.demand_mw,
       last_value(f.demand_mw IGNORE NULLS) OVER (PARTITION BY f.date, f.settlement_period ORDER BY f.publish_time
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_demand_mw,
       k.best.date AS price_date, k.best.sbp AS sbp_gbp_mwh
FROM forecasts f LEFT JOIN known k USING (date, settlement_period, publish_time)
