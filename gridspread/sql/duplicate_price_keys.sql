SELECT date, settlement_period, count(*) AS row_count, count(DISTINCT sbp_gbp_mwh) AS distinct_sbp
FROM stg_system_prices GROUP BY 1, 2 HAVING count(*) >= 2
