SELECT week_ending, competitor, count(*) AS categories, 100 * geomean(ratio) AS price_index
FROM (
  SELECT
    week_ending, competitor,
    avg(avg_price) / median(avg(avg_price)) OVER (PARTITION BY week_ending, category) AS ratio
  FROM clean_reports
  WHERE category IS NOT NULL AND competitor IS NOT NULL AND avg_price > 0
  GROUP BY week_ending, category, competitor
)
GROUP BY ALL
