SELECT date, count(*) AS row_count FROM fact GROUP BY date ORDER BY date
