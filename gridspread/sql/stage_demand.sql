SELECT * FROM stg_demand_indo
