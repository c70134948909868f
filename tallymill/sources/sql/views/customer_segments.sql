SELECT DISTINCT customer_id, trim(segment, blank) AS segment FROM customer_accounts, white_space
