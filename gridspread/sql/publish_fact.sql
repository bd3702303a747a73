, per_day AS (SELECT date, count(DISTINCT settlement_period) AS periods FROM fact GROUP BY date)
SELECT (SELECT count(*) FROM fact) AS rows_written,
       (SELECT count(*) FROM per_day WHERE periods < 46) AS short_days
