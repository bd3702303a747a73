, costs AS (
    SELECT list(carbon_gbp_mwh ORDER BY carbon_gbp_mwh) AS v FROM fact WHERE carbon_gbp_mwh IS NOT NULL
)
SELECT v[1] AS min_value, v[-1] AS max_value,
       v[len(v) // 4] AS q1, v[len(v) // 2] AS median, v[3 * len(v) // 4] AS q3
FROM costs
