, pts AS (
    SELECT strftime(date, '%Y-%m') AS month,
           CASE WHEN sbp_gbp_mwh IS NOT NULL AND wind_pct IS NOT NULL THEN wind_pct END AS x,
           CASE WHEN sbp_gbp_mwh IS NOT NULL AND wind_pct IS NOT NULL THEN sbp_gbp_mwh END AS y
    FROM fact
), mom AS (
    SELECT month, count(x) AS n, covar_samp(x, y) AS cxy, var_samp(x) AS vx, var_samp(y) AS vy,
           avg(x) AS mx, avg(y) AS my
    FROM pts GROUP BY month
)
SELECT month, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS correlation
FROM mom
