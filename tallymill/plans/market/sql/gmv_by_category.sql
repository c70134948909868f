SELECT
  week_ending, category, vendor_source, count(*) AS records,
  coalesce(sum(cents), 0) / 100 AS total_gmv
FROM clean_reports
WHERE category IS NOT NULL
GROUP BY ALL
