-- STANDALONE: latest landing per settlement period over every price record
WITH t AS (
    SELECT CAST(substr(settlement_date, 1, 10) AS DATE) AS date, CAST(p AS INTEGER) AS settlement_period,
           CASE WHEN regexp_full_match(trim(system_buy_price), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                THEN TRY_CAST(trim(system_buy_price) AS DOUBLE) END AS sbp_gbp_mwh,
           CASE WHEN regexp_full_match(trim(system_sell_price), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                THEN TRY_CAST(trim(system_sell_price) AS DOUBLE) END AS ssp_gbp_mwh,
           landed_at, request_id
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                         THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p FROM price_records)
    WHERE settlement_date IS NOT NULL AND p IS NOT NULL AND NOT isinf(p)
)
SELECT date, settlement_period,
       first(sbp_gbp_mwh ORDER BY landed_at DESC, request_id DESC, sbp_gbp_mwh DESC NULLS LAST, ssp_gbp_mwh DESC NULLS LAST) AS sbp_gbp_mwh,
       first(ssp_gbp_mwh ORDER BY landed_at DESC, request_id DESC, sbp_gbp_mwh DESC NULLS LAST, ssp_gbp_mwh DESC NULLS LAST) AS ssp_gbp_mwh,
       max(landed_at) AS landed_at
FROM t GROUP BY 1, 2
