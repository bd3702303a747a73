-- STANDALONE: latest publication per unit and reading start over every fuel record
WITH t AS (
    SELECT bm_unit, start_time, record_id, publish_time,
           CAST(substr(settlement_date, 1, 10) AS DATE) AS date, CAST(p AS INTEGER) AS settlement_period, fuel_type,
           CASE WHEN regexp_full_match(trim(generation), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                THEN TRY_CAST(trim(generation) AS DOUBLE) END AS generation_mw
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(settlement_period), '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)')
                         THEN TRY_CAST(trim(settlement_period) AS DOUBLE) END AS p FROM fuel_records)
    WHERE settlement_date IS NOT NULL AND p IS NOT NULL AND NOT isinf(p) AND fuel_type IS NOT NULL
)
SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY bm_unit, start_time ORDER BY publish_time DESC, record_id DESC) AS rk FROM t)
WHERE rk = 1
