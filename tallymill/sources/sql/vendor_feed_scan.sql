SELECT
  payload_id, record_index, week_ending, vendor_source, date_as_sent AS report_date,
  category_as_sent AS category, competitor_as_sent AS competitor, gmv, avg_price, traffic, inventory
FROM vendor_records
