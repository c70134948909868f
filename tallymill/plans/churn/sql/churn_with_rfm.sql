SELECT
  customer_id, tier AS churn_risk_tier, mrr * weight + 0 AS priority_score,
  r_score, f_score, m_score, rfm_total, rfm_segment
FROM (SELECT customer_id, max(coalesce(mrr, 0)) AS mrr FROM live_accounts GROUP BY customer_id)
JOIN year_end_tiers USING (customer_id)
LEFT JOIN (FROM rfm_runs WHERE run = 'all') USING (customer_id)
