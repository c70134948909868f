WITH visits AS (
  SELECT
    customer_id, login_date, count(*) AS n,
    login_date - lag(login_date) OVER (PARTITION BY customer_id ORDER BY login_date) AS pause
  FROM customer_logins
  WHERE customer_id IS NOT NULL
    AND make_timestamp(epoch_us(received_at))::DATE - login_date BETWEEN 0 AND 7
  GROUP BY customer_id, login_date
)
SELECT
  customer_id, spell_start, max(login_date) AS spell_end, count(*)::INT AS login_days,
  sum(n)::BIGINT AS logins
FROM (
  SELECT *, max(login_date) FILTER (pause IS NULL OR pause > 30)
    OVER (PARTITION BY customer_id ORDER BY login_date) AS spell_start
  FROM visits
)
GROUP BY customer_id, spell_start
