SELECT
  customer_id, run_date AS valid_from,
  lead(run_date) OVER (PARTITION BY customer_id ORDER BY run_date) - 1 AS valid_to, churn_state
FROM (
  SELECT customer_id, run_date, if(ended <= run_date, 'cancelled', tier) AS churn_state
  FROM (
    SELECT customer_id, run_date, run_date - max(login_date) AS idle
    FROM customer_logins
    JOIN mondays ON login_date <= run_date
      AND make_timestamp(epoch_us(received_at)) < run_date + INTERVAL 7 HOUR
    WHERE customer_id IN (SELECT customer_id FROM customer_accounts)
    GROUP BY customer_id, run_date
  )
  JOIN tier_bands ON idle BETWEEN from_days AND to_days
  LEFT JOIN (
    SELECT customer_id, min(cancelled_date) AS ended FROM account_cancellations GROUP BY customer_id
  ) USING (customer_id)
  QUALIFY churn_state
    IS DISTINCT FROM lag(churn_state) OVER (PARTITION BY customer_id ORDER BY run_date)
)
