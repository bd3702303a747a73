SELECT * FROM generation_totals
