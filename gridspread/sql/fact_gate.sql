, per_day AS (
    SELECT date, count(*) AS n, count(DISTINCT settlement_period) AS periods
    FROM fact GROUP BY date
)
SELECT (SELECT count(*) FROM fact) AS total_rows,
       (SELECT count(*) FROM fact WHERE date IS NULL OR settlement_period IS NULL) AS null_key_rows,
       (SELECT count(*) FROM fact WHERE settlement_period IS NULL OR settlement_period NOT BETWEEN 1 AND 50) AS bad_period_rows,
       (SELECT count(*) FROM per_day WHERE date IS NOT NULL AND periods < 46) AS short_days,
       (SELECT count(*) FROM fact) > 0
         AND (SELECT count(*) FROM fact WHERE date IS NULL OR settlement_period IS NULL) = 0
         AND (SELECT count(*) FROM fact WHERE settlement_period IS NULL OR settlement_period NOT BETWEEN 1 AND 50) = 0 AS passed
