SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) * 100 AS share_pct
FROM (
  SELECT
    coalesce(march.rfm_segment, 'New') AS from_segment, june.rfm_segment AS to_segment,
    count(*) AS customers, coalesce(sum(spent), 0) / 100 AS quarter_spend
  FROM (FROM rfm_runs WHERE run = 'june') AS june
  LEFT JOIN (FROM rfm_runs WHERE run = 'march') AS march USING (customer_id)
  LEFT JOIN (
    SELECT customer_id, sum(cents) AS spent FROM payments
    WHERE transaction_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY customer_id
  ) USING (customer_id)
  GROUP BY ALL
)
