SELECT
  a.*, tier AS churn_risk_tier, coalesce(mrr, 0) * weight + 0 AS priority_score,
  DATE '2025-06-30' AS scored_date
FROM joined_activity AS a
JOIN tier_bands ON coalesce(days_since_login, 0) BETWEEN from_days AND to_days
