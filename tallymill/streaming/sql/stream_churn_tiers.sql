WITH arrivals AS (
  SELECT *, make_timestamp(epoch_us(received_at))::DATE AS arrived FROM customer_logins
)
SELECT customer_id, last_login_date, idle::INT AS days_since_login, tier AS churn_risk_tier
FROM (
  SELECT
    customer_id, max(login_date) AS last_login_date,
    (SELECT max(arrived) FROM arrivals) - max(login_date) AS idle
  FROM arrivals
  WHERE customer_id IS NOT NULL AND login_date <= arrived
  GROUP BY customer_id
)
JOIN tier_bands ON idle BETWEEN from_days AND to_days
