SELECT
  *,
  if(stage_order = 1 OR users + lag(users) OVER day = 0, 100,
    round_even(users / nullif(lag(users) OVER day, 0) * 100 * 10, 0) / 10) AS conversion_pct,
  round_even((100 - conversion_pct) * 10, 0) / 10 AS drop_off_pct,
  round_even(users / nullif(first_value(users) OVER day, 0) * 100 * 10, 0) / 10 AS pct_of_total
FROM (
  SELECT
    event_day, stage, stage_order, count(DISTINCT customer_id) FILTER (stage_name = stage) AS users
  FROM clean_events, funnel_stages
  WHERE arrived < event_day + INTERVAL 30 HOUR
    AND event_day + INTERVAL 30 HOUR <= (SELECT max(arrived) FROM clean_events)
  GROUP BY ALL
)
WINDOW day AS (PARTITION BY event_day ORDER BY stage_order)
