SELECT customer_id, recency_days, frequency, monetary FROM rfm_runs WHERE run = 'all'
