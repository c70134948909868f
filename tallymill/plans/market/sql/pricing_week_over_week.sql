WITH weekly AS (
  SELECT week_ending, competitor, avg(avg_price) AS price
  FROM clean_reports WHERE competitor IS NOT NULL GROUP BY ALL
)
SELECT
  week_ending, competitor, price AS avg_pricing_index, prev_index,
  if(abs(price - prev_index) < 1e-9, 0, price - prev_index) AS index_change,
  index_change / nullif(prev_index, 0) * 100 AS change_pct
FROM weekly
LEFT JOIN (SELECT week_ending + 7 AS week_ending, competitor, price AS prev_index FROM weekly)
  USING (week_ending, competitor)
