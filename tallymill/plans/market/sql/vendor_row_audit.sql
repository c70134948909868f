SELECT
  week_ending, vendor_source,
  count(*) FILTER (NOT kept) AS rows_extracted,
  count(*) FILTER (NOT kept) - count(*) FILTER (kept) AS duplicates_removed,
  count(*) FILTER (kept) AS rows_loaded,
  count(DISTINCT vendor_source) AS vendor_count
FROM (
  SELECT week_ending, vendor_source, true AS kept FROM clean_reports
  UNION ALL
  SELECT week_ending, trim(vendor_source, blank), false FROM vendor_reports, white_space
)
GROUP BY week_ending, ROLLUP (vendor_source)
