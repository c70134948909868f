SELECT
  week_ending, vendor_source, count(*) AS raw_rows, count(DISTINCT category) AS gmv_rows,
  coalesce(sum(cents) FILTER (category IS NOT NULL), 0) / 100 AS total_gmv
FROM clean_reports
GROUP BY ALL
