, typed AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date, CAST(p_num AS INTEGER) AS settlement_period,
           sbp AS sbp_gbp_mwh, landed_at
    FROM num_price WHERE settlement_date IS NOT NULL AND p_num IS NOT NULL AND NOT isinf(p_num)
)
SELECT * FROM typed WHERE sbp_gbp_mwh < 0
