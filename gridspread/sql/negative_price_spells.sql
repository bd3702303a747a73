, days AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM stg_system_prices
),
slots AS (
    SELECT date, period, row_number() OVER (ORDER BY date, period) AS slot
    FROM days, (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS period)
    WHERE period <= CASE WHEN dayofweek(date) = 0 AND day(date) >= 25 AND month(date) = 3 THEN 46
                         WHEN dayofweek(date) = 0 AND day(date) >= 25 AND month(date) = 10 THEN 50 ELSE 48 END
),
low AS (
    SELECT s.date, s.period, s.slot, p.sbp, s.slot - row_number() OVER (ORDER BY s.slot) AS spell
    FROM slots s JOIN (SELECT date, settlement_period AS period, avg(sbp_gbp_mwh) AS sbp
                       FROM stg_system_prices GROUP BY ALL) p USING (date, period)
    WHERE p.sbp < 0
)
SELECT arg_min(date, slot) AS first_date, arg_min(period, slot) AS first_period, arg_max(date, slot) AS last_date,
       arg_max(period, slot) AS last_period, count(*) AS periods, min(sbp) AS min_sbp, avg(sbp) AS avg_sbp
FROM low GROUP BY spell
