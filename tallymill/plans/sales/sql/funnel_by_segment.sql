SELECT
  *,
  if(stage_order = 1 OR users + lag(users) OVER steps = 0, 100,
    round_even(users / nullif(lag(users) OVER steps, 0) * 100 * 10, 0) / 10) AS conversion_pct
FROM (
  SELECT
    segment, stage, stage_order, count(DISTINCT customer_id) FILTER (stage_name = stage) AS users
  FROM clean_events LEFT JOIN customer_segments USING (customer_id), funnel_stages
  WHERE customer_id IS NOT NULL
  GROUP BY ALL
)
WINDOW steps AS (PARTITION BY segment ORDER BY stage_order)
