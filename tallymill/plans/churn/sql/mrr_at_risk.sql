SELECT
  grain,
  if(grain LIKE 'segment%', a.segment, NULL) AS segment,
  if(grain LIKE '%plan', a.plan_type, NULL) AS plan_type,
  count(*) AS accounts,
  count(*) FILTER (tier <> 'active') AS flagged_accounts,
  count(*) FILTER (tier = 'high_risk') AS high_risk_accounts,
  sum(cents) / 100 AS total_mrr,
  sum(if(tier <> 'active', cents, 0)) / 100 AS flagged_mrr,
  20 * high_risk_accounts > accounts AS alert
FROM live_accounts AS a JOIN year_end_tiers USING (customer_id),
  unnest(['segment_plan', 'segment', 'plan', 'all']) AS grains(grain)
GROUP BY 1, 2, 3
