WITH RECURSIVE steps AS (
  SELECT customer_id, stage_order, event_time
  FROM timed_events JOIN funnel_stages ON stage_name = stage
), reached AS (
  SELECT customer_id, stage_order, min(event_time) AS since
  FROM steps WHERE stage_order = 1 GROUP BY ALL
  UNION ALL
  SELECT s.customer_id, s.stage_order, min(event_time)
  FROM reached AS r
  JOIN steps AS s
    ON s.customer_id = r.customer_id AND s.stage_order = r.stage_order + 1 AND event_time >= since
  GROUP BY ALL
)
SELECT
  *,
  users_in_order / nullif(lag(users_in_order) OVER (ORDER BY stage_order), 0) * 100
    AS conversion_pct
FROM (
  SELECT
    stage, stage_order,
    (SELECT count(DISTINCT customer_id) FROM steps WHERE stage_order = f.stage_order) AS users,
    (SELECT count(*) FROM reached WHERE stage_order = f.stage_order) AS users_in_order
  FROM funnel_stages AS f
)
