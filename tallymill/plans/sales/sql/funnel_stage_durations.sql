WITH entries AS (
  SELECT customer_id, stage, stage_order, min(event_time) AS entered
  FROM timed_events JOIN funnel_stages ON stage_name = stage
  GROUP BY ALL
)
SELECT
  month_start, from_stage, to_stage, count(*) AS customers, avg(took) AS mean_hours,
  quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.9) AS p90_hours
FROM (
  SELECT
    date_trunc('month', b.entered)::DATE AS month_start, a.stage AS from_stage, b.stage AS to_stage,
    (epoch(b.entered) - epoch(a.entered)) / 3600 AS took
  FROM entries AS a JOIN entries AS b USING (customer_id)
  WHERE b.stage_order = a.stage_order + 1 AND b.entered >= a.entered
)
GROUP BY ALL
