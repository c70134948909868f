SELECT
  stage,
  count(*) AS deals,
  avg(floor((epoch(TIMESTAMP '2025-07-01 06:00:00') - epoch(event_time)) / 86400))
    AS mean_idle_days,
  coalesce(sum(round(deal_value * 100)::BIGINT), 0) / 100 AS open_value,
  win_probability,
  open_value * win_probability AS expected_value
FROM (
  SELECT * FROM timed_events JOIN deal_stages ON stage_name = stage
  QUALIFY stage_order <= 4 AND 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY event_time DESC, stage_order DESC, deal_value DESC NULLS LAST
  )
)
JOIN stage_outlooks USING (stage)
GROUP BY stage, win_probability
