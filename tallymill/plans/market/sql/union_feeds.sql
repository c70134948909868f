SELECT * FROM vendor_reports
UNION ALL BY NAME
SELECT
  payload_id, vendor_source, week_ending, date_as_sent AS report_date, category_as_sent AS category,
  competitor_as_sent AS competitor, gmv, avg_price, traffic, inventory
FROM vendor_records
