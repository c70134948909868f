SELECT
  payload_id, record_index, request_date, fetched_at,
  max(whole) FILTER (field = 'customer_id') AS customer_id,
  max(words) FILTER (field = 'stage_name') AS stage_as_sent,
  max(words) FILTER (field = 'event_date') AS date_as_sent,
  max(stripped) FILTER (field = 'stage_name') AS stage_name,
  max(stripped) FILTER (field = 'event_date') AS date_text,
  max(figure) FILTER (field = 'deal_value') AS deal_value,
  count(*) FILTER (field = 'deal_value') > 0 AS has_value_field
FROM feed_fields
WHERE feed = 'records'
GROUP BY ALL
