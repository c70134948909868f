SELECT
  payload_id, record_index, week_ending, vendor_source,
  max(words) FILTER (field = 'report_date') AS date_as_sent,
  max(words) FILTER (field = 'category') AS category_as_sent,
  max(words) FILTER (field = 'competitor') AS competitor_as_sent,
  max(stripped) FILTER (field = 'report_date') AS date_text,
  max(stripped) FILTER (field = 'category') AS category,
  max(stripped) FILTER (field = 'competitor') AS competitor,
  max(figure) FILTER (field = 'gmv') AS gmv,
  max(figure) FILTER (field = 'avg_price') AS avg_price,
  max(whole) FILTER (field = 'traffic') AS traffic,
  max(whole) FILTER (field = 'inventory') AS inventory,
  list(field) AS fields
FROM feed_fields
WHERE feed = 'data'
GROUP BY ALL
