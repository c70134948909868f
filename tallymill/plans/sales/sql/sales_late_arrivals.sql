SELECT
  event_day,
  count(*) AS event_count,
  count(*) FILTER (arrived < event_day + INTERVAL 30 HOUR) AS on_time,
  count(*) FILTER (arrived < event_day + INTERVAL 198 HOUR) AS within_week,
  (sum(copies) - count(*))::BIGINT AS resent_rows,
  on_time / event_count * 100 AS on_time_pct
FROM unique_events
WHERE event_day IS NOT NULL
GROUP BY event_day
