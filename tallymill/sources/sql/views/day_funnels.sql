SELECT
  event_day, stage, stage_order, count(DISTINCT customer_id) FILTER (stage_name = stage) AS users,
  max(arrived) AS last_arrival
FROM clean_events, funnel_stages
WHERE event_day IS NOT NULL
GROUP BY ALL
