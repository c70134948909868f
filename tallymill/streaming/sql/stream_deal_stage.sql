SELECT
  customer_id,
  last(stage ORDER BY event_time, stage_order) AS current_stage,
  min(event_time) AS first_event_time,
  max(event_time) AS last_event_time,
  max(nullif(stage_order, 6)) AS furthest_stage_order
FROM timed_events JOIN deal_stages ON stage_name = stage
GROUP BY customer_id
