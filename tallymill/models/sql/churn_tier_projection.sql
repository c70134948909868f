WITH RECURSIVE moves AS (
  SELECT
    a.tier AS from_tier, b.tier AS to_tier,
    count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS share
  FROM monday_tiers AS a
  JOIN monday_tiers AS b ON a.customer_id = b.customer_id AND b.run_date = a.run_date + 7
  WHERE a.run_date >= DATE '2024-09-30'
  GROUP BY a.tier, b.tier
), shares AS (
  SELECT a.tier AS from_tier, b.tier AS to_tier, coalesce(
    share, (a.tier = b.tier AND a.tier NOT IN (SELECT from_tier FROM moves))::INT
  ) AS share
  FROM tier_bands AS a CROSS JOIN tier_bands AS b
  LEFT JOIN moves ON from_tier = a.tier AND to_tier = b.tier
), projected AS (
  SELECT 0 AS weeks_ahead, tier AS churn_risk_tier, count(customer_id)::DOUBLE AS expected_customers
  FROM tier_bands LEFT JOIN (FROM monday_tiers WHERE run_date = DATE '2025-06-30') USING (tier)
  GROUP BY tier
  UNION ALL
  SELECT weeks_ahead + 1, to_tier, sum(expected_customers * share)
  FROM projected JOIN shares ON from_tier = churn_risk_tier
  WHERE weeks_ahead < 26
  GROUP BY 1, 2
)
SELECT * FROM projected
