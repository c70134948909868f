SELECT
  customer_id,
  e.stage_name AS stage_as_sent,
  trim(e.stage_name, blank) AS stage_name,
  trim(e.event_date, blank) AS date_text,
  if(isfinite(e.deal_value), e.deal_value, NULL) AS deal_value,
  make_timestamp(epoch_us(received_at)) AS arrived,
  CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS TIMESTAMP) END AS event_time,
  event_time::DATE AS event_day
FROM sales_events AS e, white_space
