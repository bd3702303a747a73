SELECT 'only_fact' AS side, 0::BIGINT AS surplus, * FROM fact WHERE false
