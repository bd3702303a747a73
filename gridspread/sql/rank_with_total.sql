SELECT carbon_gbp_mwh, row_number() OVER (ORDER BY carbon_gbp_mwh) AS rn, count(*) OVER () AS n
FROM fact WHERE carbon_gbp_mwh IS NOT NULL
