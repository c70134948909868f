SELECT
  * REPLACE (if(isfinite(t.amount), t.amount, NULL) AS amount),
  if(isfinite(t.amount), round(t.amount * 100), NULL)::BIGINT AS cents
FROM customer_transactions AS t
