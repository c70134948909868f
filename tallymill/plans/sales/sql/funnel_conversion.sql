SELECT
  *,
  lag(users) OVER steps AS prev_users,
  if(stage_order = 1 OR users + prev_users = 0, 100,
    round_even(users / nullif(prev_users, 0) * 100 * 10, 0) / 10) AS conversion_pct,
  round_even((100 - conversion_pct) * 10, 0) / 10 AS drop_off_pct,
  round_even(users / nullif(first_value(users) OVER steps, 0) * 100 * 10, 0) / 10 AS pct_of_total
FROM (
  SELECT stage, stage_order, count(DISTINCT customer_id) AS users
  FROM funnel_stages LEFT JOIN clean_events ON stage_name = stage
  GROUP BY ALL
)
WINDOW steps AS (ORDER BY stage_order)
