SELECT customer_id, idle::INT AS days_since_login, tier AS churn_risk_tier
FROM (
  SELECT customer_id, DATE '2025-06-30' - max(login_date) AS idle FROM customer_logins
  WHERE customer_id IS NOT NULL AND login_date <= DATE '2025-06-30' GROUP BY customer_id
)
JOIN tier_bands ON idle BETWEEN from_days AND to_days
