WITH visits AS (
  SELECT DISTINCT
    customer_id, date_trunc('month', login_date)::DATE AS visited,
    min(visited) OVER (PARTITION BY customer_id) AS cohort_month
  FROM customer_logins
  WHERE customer_id IS NOT NULL AND login_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
)
SELECT
  cohort_month,
  n::INT AS months_later,
  count(DISTINCT customer_id) AS cohort_size,
  count(*) FILTER (date_diff('month', cohort_month, visited) = n) AS retained,
  retained / cohort_size * 100 AS retention_pct
FROM visits JOIN range(12) AS later(n) ON n <= date_diff('month', cohort_month, DATE '2025-06-01')
GROUP BY cohort_month, n
