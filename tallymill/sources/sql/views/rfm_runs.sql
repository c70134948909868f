-- RFM scores over all rows, and over the rows dated up to each of two snapshots.
WITH measures AS (
  SELECT
    run, customer_id,
    (snapshot - max(transaction_date))::INT AS recency_days,
    count(transaction_date) AS frequency,
    coalesce(sum(cents), 0) / 100 AS monetary
  FROM payments
  JOIN (VALUES
    ('all', DATE '2025-06-30'), ('march', DATE '2025-03-31'), ('june', DATE '2025-06-30')
  ) AS runs(run, snapshot) ON run = 'all' OR transaction_date <= snapshot
  WHERE customer_id IS NOT NULL
  GROUP BY run, snapshot, customer_id
), placed AS (
  SELECT
    *,
    count(*) OVER (PARTITION BY run) - 1 AS others,
    count(recency_days) OVER (PARTITION BY run) - 1 AS dated_others,
    rank() OVER (PARTITION BY run ORDER BY recency_days NULLS LAST) - 1 AS r_below,
    row_number() OVER (PARTITION BY run ORDER BY frequency, customer_id) - 1 AS f_below,
    row_number() OVER (PARTITION BY run ORDER BY monetary, customer_id) - 1 AS m_below
  FROM measures
)
SELECT
  run, customer_id, recency_days, frequency, monetary,
  CASE WHEN recency_days IS NOT NULL
    THEN 6 - greatest(ceil(5 * r_below / greatest(dated_others, 1)), 1)::INT END
    AS r_score,
  greatest(ceil(5 * f_below / greatest(others, 1)), 1)::INT AS f_score,
  greatest(ceil(5 * m_below / greatest(others, 1)), 1)::INT AS m_score,
  r_score + f_score + m_score AS rfm_total,
  CASE WHEN rfm_total > 12 THEN 'Champion' WHEN rfm_total > 9 THEN 'Loyal'
    WHEN rfm_total > 6 THEN 'At Risk' WHEN rfm_total > 0 THEN 'Lost' END AS rfm_segment
FROM placed
