SELECT
  *, sum(share_pct ** 2) OVER (PARTITION BY week_ending, vendor_source, category) AS concentration
FROM (
  SELECT
    week_ending, vendor_source, category, competitor,
    sum(cents) / 100 AS total_gmv,
    sum(cents) / sum(sum(cents)) OVER market * 100 AS share_pct,
    rank() OVER (market ORDER BY sum(cents) DESC)::INT AS gmv_rank
  FROM clean_reports
  WHERE category IS NOT NULL AND competitor IS NOT NULL
  GROUP BY 1, 2, 3, 4
  HAVING sum(cents) > 0
  WINDOW market AS (PARTITION BY week_ending, vendor_source, category)
)
