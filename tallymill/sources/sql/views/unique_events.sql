SELECT
  customer_id, stage_name, date_text, deal_value, event_day,
  round(deal_value * 100)::BIGINT AS cents, min(arrived) AS arrived, count(*) AS copies
FROM clean_events
GROUP BY ALL
