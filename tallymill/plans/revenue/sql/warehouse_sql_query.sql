SELECT
  date_trunc('month', transaction_date)::DATE AS month_start,
  CASE WHEN customer_id IN (SELECT customer_id FROM customer_accounts WHERE is_active) THEN 'active'
    WHEN customer_id IN (SELECT customer_id FROM customer_accounts) THEN 'inactive'
    ELSE 'unknown' END AS account_state,
  count(DISTINCT transaction_id) AS transaction_count,
  count(DISTINCT customer_id) AS customers,
  sum(cents) / 100 AS revenue
FROM payments
WHERE transaction_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
GROUP BY 1, 2
