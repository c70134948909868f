WITH customers AS (
  SELECT
    max(cents) AS cents,
    (SELECT min(login_date) FROM customer_logins WHERE customer_id = a.customer_id) AS started,
    (SELECT min(cancelled_date) FROM account_cancellations WHERE customer_id = a.customer_id)
      AS ended
  FROM clean_accounts AS a
  GROUP BY customer_id
)
SELECT
  opened::DATE AS month_start,
  count(started) AS opening_customers,
  count(*) FILTER (ended <= last_day(opened)) AS lost_customers,
  coalesce(sum(cents) FILTER (ended <= last_day(opened)), 0) / 100 AS lost_mrr,
  lost_customers / greatest(opening_customers, 1) * 100 AS attrition_pct,
  50 * lost_customers > opening_customers AS above_target
FROM generate_series(DATE '2024-08-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(opened)
LEFT JOIN customers ON started < opened AND coalesce(ended >= opened, true)
GROUP BY opened
