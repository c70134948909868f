SELECT * FROM deal_stages WHERE stage_order <= 5
