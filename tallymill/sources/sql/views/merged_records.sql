SELECT DISTINCT
  vendor_source, week_ending, date_text, category, competitor, gmv, avg_price, traffic, inventory
FROM vendor_records
