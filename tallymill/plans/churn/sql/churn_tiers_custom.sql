SELECT
  customer_id, idle::INT AS days_since_login, tier AS default_tier,
  CASE WHEN idle > 50 THEN 'high_risk' WHEN idle > 20 THEN 'medium_risk'
    WHEN idle > 5 THEN 'low_risk' ELSE 'active' END AS custom_tier
FROM (
  SELECT customer_id, DATE '2025-06-30' - max(login_date) AS idle
  FROM customer_accounts LEFT JOIN customer_logins USING (customer_id)
  GROUP BY customer_id
)
JOIN tier_bands ON coalesce(idle, 0) BETWEEN from_days AND to_days
