SELECT date, count(DISTINCT settlement_period) AS n_periods FROM fact
GROUP BY date HAVING count(DISTINCT settlement_period) < 46 ORDER BY date
