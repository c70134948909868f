-- Follows the walk for 500 moves, after which nothing measurable is left of it.
WITH RECURSIVE steps AS (
  SELECT
    stage, lead(stage) OVER (PARTITION BY customer_id ORDER BY event_time, stage_order) AS onward
  FROM (
    SELECT DISTINCT customer_id, event_time, stage, stage_order
    FROM timed_events JOIN deal_stages ON stage_name = stage
  )
), moves AS MATERIALIZED (
  SELECT stage AS origin, onward, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
  FROM steps WHERE stage NOT LIKE 'Closed%' GROUP BY stage, onward
), walks AS (
  SELECT stage, count(*) AS event_count, stage AS place, 0 AS walked, 1::DOUBLE AS chance
  FROM steps GROUP BY stage
  UNION ALL
  SELECT stage, event_count, onward, walked + 1, sum(chance * share)
  FROM walks JOIN moves ON origin = place
  WHERE walked < 500
  GROUP BY 1, 2, 3, 4
)
SELECT
  stage, event_count,
  sum(if(place = 'Closed Won', chance, 0)) AS win_probability,
  sum(if(walked > 0, chance, 0)) AS expected_moves
FROM walks
GROUP BY ALL
