SELECT
  customer_id, won_date,
  (SELECT min(login_date) - won_date FROM customer_logins
   WHERE customer_id = w.customer_id AND login_date >= won_date)::INT AS days_to_login,
  (SELECT min(transaction_date) - won_date FROM payments
   WHERE customer_id = w.customer_id AND transaction_date >= won_date)::INT AS days_to_purchase,
  (SELECT coalesce(sum(cents), 0) / 100 FROM payments
   WHERE customer_id = w.customer_id AND transaction_date BETWEEN won_date AND won_date + 89
  ) AS spend_first_90d
FROM (
  SELECT customer_id, min(event_day) AS won_date FROM timed_events
  WHERE stage_name = 'Closed Won' GROUP BY customer_id
) AS w
