SELECT request_id, settlement_date, settlement_period, demand, national_demand, dmw AS demand_mw FROM num_demand
