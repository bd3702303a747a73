SELECT CAST(row_number() OVER (ORDER BY date NULLS FIRST, settlement_period NULLS FIRST,
                               sbp_gbp_mwh NULLS FIRST, ssp_gbp_mwh NULLS FIRST) AS INTEGER) AS row_no,
       date, settlement_period, sbp_gbp_mwh, ssp_gbp_mwh,
       (SELECT count(*) FROM stg_system_prices) AS total_rows
FROM stg_system_prices
ORDER BY date NULLS FIRST, settlement_period NULLS FIRST, sbp_gbp_mwh NULLS FIRST, ssp_gbp_mwh NULLS FIRST
LIMIT 5
