WITH customers AS (
  SELECT
    DATE '2025-03-31' - max(login_date) AS idle,
    customer_id IN (
      SELECT customer_id FROM account_cancellations
      WHERE cancelled_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29'
    ) AS churns
  FROM customer_logins
  SEMI JOIN customer_accounts USING (customer_id)
  ANTI JOIN (FROM account_cancellations WHERE cancelled_date <= '2025-03-31') USING (customer_id)
  WHERE login_date <= DATE '2025-03-31'
  GROUP BY customer_id
)
SELECT
  n::INT AS threshold_days,
  count(*) FILTER (idle > n) AS flagged,
  count(*) FILTER (idle > n AND churns) AS caught,
  count(*) FILTER (idle <= n AND churns) AS missed,
  caught / nullif(flagged, 0) * 100 AS precision_pct,
  caught / nullif(caught + missed, 0) * 100 AS recall_pct
FROM range(1, 121) AS thresholds(n) LEFT JOIN customers ON true
GROUP BY n
