SELECT
  *,
  CASE WHEN old_tier = new_tier THEN 'keep' WHEN old_tier <> new_tier THEN 'update'
    WHEN new_tier IS NULL THEN 'delete' ELSE 'insert' END AS sync_action
FROM (
  SELECT
    customer_id,
    nullif(coalesce(max(tier) FILTER (run_date = '2025-06-23'), 'high_risk'), 'active') AS old_tier,
    nullif(coalesce(max(tier) FILTER (run_date = '2025-06-30'), 'high_risk'), 'active') AS new_tier
  FROM live_accounts LEFT JOIN monday_tiers USING (customer_id)
  GROUP BY customer_id
)
WHERE old_tier IS NOT NULL OR new_tier IS NOT NULL
