SELECT
  customer_id, stage_as_sent AS stage_name, event_time,
  replace(strftime(arrived, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS received_at
FROM clean_events
