SELECT
  customer_id, account_name, plan_type, mrr, segment, csm_owner, days_since_login,
  coalesce(bought, 0) AS transactions_last_90d,
  spent AS spend_last_90d,
  tier AS churn_risk_tier,
  coalesce(mrr, 0) * weight + 0 AS priority_score,
  DATE '2025-06-30' AS scored_date,
  20 * count(*) FILTER (tier = 'high_risk') OVER () > count(*) OVER () AS alert
FROM live_accounts
JOIN year_end_tiers USING (customer_id)
LEFT JOIN (
  SELECT customer_id, count(DISTINCT transaction_id) AS bought, sum(cents) / 100 AS spent
  FROM payments WHERE transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
  GROUP BY customer_id
) USING (customer_id)
