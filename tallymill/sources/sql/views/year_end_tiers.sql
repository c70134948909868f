SELECT customer_id, idle::INT AS days_since_login, tier, weight
FROM (SELECT DISTINCT customer_id FROM customer_accounts)
LEFT JOIN (
  SELECT customer_id, DATE '2025-06-30' - max(login_date) AS idle
  FROM customer_logins WHERE login_date <= DATE '2025-06-30' GROUP BY customer_id
) USING (customer_id)
JOIN tier_bands ON coalesce(idle, 91) BETWEEN from_days AND to_days
