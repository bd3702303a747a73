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
),
spells AS (
    SELECT arg_min(date, slot) AS first_date, arg_min(period, slot) AS first_period,
           min(epoch_us(timezone('Europe/London', CAST(date AS TIMESTAMP))) + (period - 1) * CAST(1800000000 AS BIGINT)) AS t0,
           max(epoch_us(timezone('Europe/London', CAST(date AS TIMESTAMP))) + period * CAST(1800000000 AS BIGINT)) AS t1
    FROM low GROUP BY spell
),
breaks AS (
    SELECT bm_unit, lag(start_time) OVER (PARTITION BY bm_unit ORDER BY start_time) AS break_start, start_time AS break_end
    FROM (SELECT DISTINCT bm_unit, start_time FROM typed_fuel)
)
SELECT bm_unit, break_start, break_end, first_date, first_period,
       (least(t1, epoch_us(break_end)) - greatest(t0, epoch_us(break_start))) / 60000000.0::DOUBLE AS overlap_minutes
FROM breaks JOIN spells ON epoch_us(break_end) > t0 AND epoch_us(break_start) < t1
WHERE epoch_us(break_end) - epoch_us(break_start) > 1800000000
