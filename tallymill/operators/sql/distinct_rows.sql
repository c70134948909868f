SELECT DISTINCT transaction_id, customer_id, transaction_date, amount FROM payments
