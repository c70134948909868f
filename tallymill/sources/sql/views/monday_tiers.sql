SELECT customer_id, run_date, tier
FROM (
  SELECT customer_id, run_date, run_date - max(login_date) AS idle
  FROM (SELECT DISTINCT customer_id, login_date FROM customer_logins WHERE customer_id IS NOT NULL)
  JOIN mondays ON login_date <= run_date
  GROUP BY customer_id, run_date
)
JOIN tier_bands ON idle BETWEEN from_days AND to_days
