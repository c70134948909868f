SELECT
  csm_owner, customer_id, mrr, days_since_login, tier AS churn_risk_tier,
  cents * weight / 100 AS priority_score,
  row_number() OVER (PARTITION BY csm_owner ORDER BY cents * weight DESC, customer_id) AS owner_rank
FROM (
  SELECT csm_owner, customer_id, max(coalesce(mrr, 0)) AS mrr, max(cents) AS cents
  FROM live_accounts GROUP BY ALL
)
JOIN year_end_tiers USING (customer_id)
WHERE tier <> 'active'
