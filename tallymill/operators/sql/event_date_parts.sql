SELECT
  customer_id, stage_as_sent AS stage_name, event_time AS event_date,
  year(event_time)::INT AS event_date_year,
  month(event_time)::INT AS event_date_month,
  quarter(event_time)::INT AS event_date_quarter,
  week(event_time)::INT AS event_date_week,
  dayname(event_time) AS event_date_weekday
FROM clean_events
