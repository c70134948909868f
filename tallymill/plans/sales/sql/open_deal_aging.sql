SELECT
  customer_id, stage, event_time AS last_event_time, deal_value,
  floor((epoch(TIMESTAMP '2025-07-01 06:00:00') - epoch(event_time)) / 86400)::INT AS idle_days
FROM timed_events JOIN deal_stages ON stage_name = stage
QUALIFY stage_order <= 4 AND 1 = row_number() OVER (
  PARTITION BY customer_id ORDER BY event_time DESC, stage_order DESC, deal_value DESC NULLS LAST
)
