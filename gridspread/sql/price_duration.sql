SELECT sbp_gbp_mwh AS price, row_number() OVER (ORDER BY sbp_gbp_mwh DESC) AS rank_desc
FROM fact WHERE sbp_gbp_mwh IS NOT NULL
