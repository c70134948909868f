SELECT customer_id, monetary, row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank
FROM rfm_runs
WHERE run = 'all'
