SELECT
  now.run_date, coalesce(earlier.tier, 'new') AS from_tier, now.tier AS to_tier,
  count(*) AS customers, sum(cents) / 100 AS total_mrr
FROM monday_tiers AS now
JOIN (SELECT customer_id, max(cents) AS cents FROM live_accounts GROUP BY ALL) USING (customer_id)
LEFT JOIN monday_tiers AS earlier
  ON earlier.customer_id = now.customer_id AND earlier.run_date = now.run_date - 7
WHERE now.run_date >= DATE '2024-07-08'
GROUP BY ALL
