SELECT
  gates.*,
  if(stored_scored_date IS NULL, NULL, coalesce(bought, 0))::BIGINT AS stored_transactions,
  if(stored_scored_date IS NULL, NULL, coalesce(spent, 0)) / 100 AS stored_spend
FROM (
  SELECT
    *,
    max(run_date) FILTER (accounts > 0 AND NOT alert) OVER (ORDER BY run_date) AS stored_scored_date
  FROM (
    SELECT
      run_date,
      count(tier) AS accounts,
      count(*) FILTER (tier = 'high_risk') AS high_risk,
      count(*) FILTER (tier = 'medium_risk') AS medium_risk,
      count(*) FILTER (tier = 'low_risk') AS low_risk,
      count(*) FILTER (tier = 'active') AS active,
      high_risk / greatest(accounts, 1) * 100 AS high_risk_pct,
      20 * high_risk > accounts AS alert
    FROM mondays
    LEFT JOIN (FROM monday_tiers JOIN live_accounts USING (customer_id)) USING (run_date)
    GROUP BY run_date
  )
) AS gates
LEFT JOIN (
  SELECT run_date AS stored_scored_date, sum(ids) AS bought, sum(paid) AS spent
  FROM (
    SELECT customer_id, run_date, count(DISTINCT transaction_id) AS ids, sum(cents) AS paid
    FROM monday_tiers JOIN payments USING (customer_id)
    WHERE run_date - transaction_date BETWEEN 0 AND 90
    GROUP BY ALL
  )
  JOIN live_accounts USING (customer_id)
  GROUP BY run_date
) USING (stored_scored_date)
