-- STANDALONE: landed price records under the unit-bearing names
SELECT settlement_date AS date, settlement_period, system_buy_price AS sbp_gbp_mwh, system_sell_price AS ssp_gbp_mwh FROM price_records
