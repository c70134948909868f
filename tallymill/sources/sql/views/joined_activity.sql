-- The plain three-way join, whose repeated rows inflate the spend.
SELECT
  a.customer_id, account_name, plan_type, mrr, segment, csm_owner,
  (DATE '2025-06-30' - max(login_date))::INT AS days_since_login,
  count(DISTINCT transaction_id) AS transactions_last_90d,
  sum(p.cents) / 100 AS spend_last_90d
FROM (FROM clean_accounts WHERE is_active) AS a
LEFT JOIN (FROM customer_logins WHERE login_date >= DATE '2025-04-01') USING (customer_id)
LEFT JOIN (FROM payments WHERE transaction_date >= DATE '2025-04-01') AS p USING (customer_id)
GROUP BY ALL
