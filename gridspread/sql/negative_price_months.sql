SELECT strftime(date, '%Y-%m') AS month, count(sbp_gbp_mwh) AS priced_periods,
       count(*) FILTER (WHERE sbp_gbp_mwh < 0) AS negative_periods,
       CASE WHEN count(sbp_gbp_mwh) > 0
            THEN (count(*) FILTER (WHERE sbp_gbp_mwh < 0))::DOUBLE / count(sbp_gbp_mwh) END AS negative_share,
       min(sbp_gbp_mwh) AS min_sbp
FROM fact GROUP BY 1
