SELECT
  *,
  users / nullif(first_value(users) OVER (PARTITION BY event_day ORDER BY stage_order), 0) * 100
    AS pct_of_total
FROM (
  SELECT
    d.event_day, stage, stage_order,
    count(DISTINCT customer_id) FILTER (stage_name = stage) AS users
  FROM (SELECT DISTINCT event_day FROM clean_events) AS d
  JOIN clean_events AS e ON e.event_day BETWEEN d.event_day - 27 AND d.event_day, funnel_stages
  GROUP BY ALL
)
