WITH timely AS (
  SELECT DISTINCT customer_id, stage_name, event_time FROM timed_events
  WHERE arrived <= event_time + INTERVAL 168 HOUR
)
SELECT
  w.customer_id, w.event_time AS won_time, max(l.event_time) AS lead_time,
  (epoch(w.event_time) - epoch(max(l.event_time))) / 3600 AS hours_to_win
FROM timely AS w
LEFT JOIN timely AS l
  ON l.customer_id = w.customer_id AND l.stage_name = 'Lead Created'
  AND l.event_time BETWEEN w.event_time - INTERVAL 90 DAY AND w.event_time
WHERE w.stage_name = 'Closed Won'
GROUP BY 1, 2
