SELECT tier AS churn_risk_tier, count(*) AS accounts
FROM live_accounts JOIN year_end_tiers USING (customer_id)
GROUP BY tier
ORDER BY accounts DESC, tier
