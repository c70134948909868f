SELECT
  transaction_id, p.customer_id, transaction_date, amount,
  login_date AS last_login_date,
  (transaction_date - login_date)::INT AS days_since_login,
  if(p.customer_id IS NULL OR transaction_date IS NULL, NULL, tier) AS churn_risk_tier
FROM payments AS p
ASOF LEFT JOIN customer_logins AS l
  ON p.customer_id = l.customer_id AND transaction_date >= login_date
JOIN tier_bands ON coalesce(transaction_date - login_date, 91) BETWEEN from_days AND to_days
