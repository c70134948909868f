WITH first_leads AS (
  SELECT customer_id, min(event_time) AS led FROM timed_events
  WHERE stage_name = 'Lead Created' GROUP BY customer_id
), waits AS (
  SELECT led, (
    SELECT (epoch(min(event_time)) - epoch(led)) / 86400 FROM timed_events
    WHERE customer_id = l.customer_id AND stage_name = 'Closed Won' AND event_time >= led
  ) AS wait
  FROM first_leads AS l
)
SELECT
  date_trunc('week', led)::DATE AS cohort_week,
  count(*) AS leads,
  count(*) FILTER (wait <= 30) AS won_30d,
  count(*) FILTER (wait <= 60) AS won_60d,
  count(*) FILTER (wait <= 90) AS won_90d,
  count(wait) AS won_ever,
  count(wait) / count(*) * 100 AS won_pct
FROM waits
GROUP BY 1
