SELECT
  * REPLACE (if(isfinite(a.mrr), a.mrr, NULL) AS mrr),
  if(isfinite(a.mrr), round(a.mrr * 100), 0)::BIGINT AS cents
FROM customer_accounts AS a
