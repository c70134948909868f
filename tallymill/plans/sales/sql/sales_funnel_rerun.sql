SELECT
  event_day AS loaded_date, stage, stage_order, users,
  if(last_arrival >= TIMESTAMP '2025-04-01', 2, 1) AS written_by
FROM day_funnels
