SELECT CAST(sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_date,
       CAST(sum(CASE WHEN settlement_period IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_settlement_period,
       CAST(sum(CASE WHEN sbp_gbp_mwh IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sbp,
       CAST(sum(CASE WHEN ssp_gbp_mwh IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ssp
FROM fact
