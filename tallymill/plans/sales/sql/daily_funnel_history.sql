SELECT
  event_day, stage, stage_order, users,
  lag(users) OVER day AS prev_users,
  if(stage_order = 1 OR users + prev_users = 0, 100,
    round_even(users / nullif(prev_users, 0) * 100 * 10, 0) / 10) AS conversion_pct,
  round_even((100 - conversion_pct) * 10, 0) / 10 AS drop_off_pct,
  round_even(users / nullif(first_value(users) OVER day, 0) * 100 * 10, 0) / 10 AS pct_of_total
FROM day_funnels
WINDOW day AS (PARTITION BY event_day ORDER BY stage_order)
