SELECT
  activity_date,
  coalesce(sum(n) FILTER (login_date = activity_date), 0)::BIGINT AS logins,
  count(DISTINCT customer_id) FILTER (login_date = activity_date) AS customers,
  count(DISTINCT customer_id) FILTER (login_date >= activity_date - 30) AS within_30d,
  count(DISTINCT customer_id) FILTER (login_date >= activity_date - 60) AS within_60d,
  count(DISTINCT customer_id) AS within_90d
FROM (SELECT DATE '2024-07-01' + d::INT AS activity_date FROM range(365) AS days(d))
LEFT JOIN (
  SELECT customer_id, login_date, count(*) AS n FROM customer_logins
  WHERE customer_id IS NOT NULL GROUP BY ALL
) ON login_date BETWEEN activity_date - 90 AND activity_date
GROUP BY activity_date
