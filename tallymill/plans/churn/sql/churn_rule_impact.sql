SELECT
  b.tier AS established_tier, y.tier AS corrected_tier, count(*) AS accounts,
  sum(cents) / 100 AS total_mrr
FROM live_accounts
JOIN year_end_tiers AS y USING (customer_id)
LEFT JOIN (
  SELECT customer_id, DATE '2025-06-30' - max(login_date) AS idle
  FROM customer_logins WHERE login_date >= DATE '2025-04-01' GROUP BY customer_id
) USING (customer_id)
JOIN tier_bands AS b ON coalesce(idle, 0) BETWEEN from_days AND to_days
GROUP BY ALL
