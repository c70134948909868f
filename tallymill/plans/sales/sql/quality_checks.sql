SELECT
  event_day, check_name, count(stage) AS checked_rows,
  count(stage) FILTER (check_name = 'no_negative_users' AND users < 0) AS failing_rows,
  failing_rows = 0 AND (check_name <> 'not_empty' OR checked_rows > 0) AS passed
FROM (
  SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::DATE AS event_day
  FROM day_funnels
)
LEFT JOIN day_funnels USING (event_day)
CROSS JOIN unnest(['not_empty', 'has_stage_col', 'no_negative_users']) AS checks(check_name)
GROUP BY event_day, check_name
