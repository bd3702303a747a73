SELECT DISTINCT date, strftime(date, '%Y-%m') AS month FROM fact
