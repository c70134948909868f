SELECT * EXCLUDE (cents) FROM payments WHERE transaction_date >= DATE '2025-04-01'
