SELECT
  count(*) AS accounts,
  count(*) FILTER (tier = 'high_risk') AS high_risk,
  count(*) FILTER (tier = 'medium_risk') AS medium_risk,
  count(*) FILTER (tier = 'low_risk') AS low_risk,
  count(*) FILTER (tier = 'active') AS active,
  high_risk / greatest(accounts, 1) * 100 AS high_risk_pct,
  20 * high_risk > accounts AS alert
FROM live_accounts JOIN year_end_tiers USING (customer_id)
