SELECT * FROM fact WHERE sbp_gbp_mwh IS NOT NULL
