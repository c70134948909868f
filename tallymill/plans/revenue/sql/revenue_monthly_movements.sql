WITH spend AS (
  SELECT
    customer_id, date_trunc('month', transaction_date) AS paid_in,
    greatest(coalesce(sum(cents), 0), 0) AS cents
  FROM payments WHERE customer_id IS NOT NULL GROUP BY 1, 2
), compared AS (
  SELECT
    opened::DATE AS month_start,
    coalesce(sum(cents) FILTER (paid_in = opened), 0) AS latest,
    coalesce(sum(cents) FILTER (paid_in = opened - INTERVAL 1 MONTH), 0) AS former,
    coalesce(sum(cents) FILTER (paid_in < opened), 0) AS ever
  FROM generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(opened)
  LEFT JOIN spend ON paid_in <= opened
  GROUP BY opened, customer_id
)
SELECT
  month_start,
  sum(latest) / 100 AS revenue,
  sum(if(ever = 0, latest, 0)) / 100 AS new_revenue,
  sum(if(ever > 0 AND former = 0, latest, 0)) / 100 AS returning_revenue,
  sum(if(former > 0 AND latest > former, latest - former, 0)) / 100 AS expansion,
  sum(if(latest > 0 AND latest < former, former - latest, 0)) / 100 AS contraction,
  sum(if(latest = 0, former, 0)) / 100 AS lapsed_revenue
FROM compared
GROUP BY month_start
