SELECT
  tier AS churn_risk_tier, count(*) AS accounts, count(*) - count(idle) AS without_login,
  row_number() OVER (ORDER BY count(*) DESC, tier)::INT AS tier_rank
FROM live_accounts
LEFT JOIN (
  SELECT customer_id, DATE '2025-06-30' - max(login_date) AS idle
  FROM customer_logins WHERE login_date >= DATE '2025-04-01' GROUP BY customer_id
) USING (customer_id)
JOIN tier_bands ON coalesce(idle, 0) BETWEEN from_days AND to_days
GROUP BY tier
ORDER BY tier_rank
