SELECT
  vendor_source, report_day AS report_date, category, competitor,
  week_ending, gmv, avg_price, traffic, inventory
FROM clean_reports
WHERE report_day IS NOT NULL AND category IS NOT NULL AND competitor IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY vendor_source, report_day, category, competitor
  ORDER BY week_ending DESC, gmv DESC NULLS LAST, avg_price DESC NULLS LAST,
    traffic DESC NULLS LAST, inventory DESC NULLS LAST
)
