SELECT
  request_date AS loaded_date,
  count(DISTINCT customer_id) AS total_leads,
  count(DISTINCT customer_id) FILTER (stage_name = 'Closed Won') AS closed_won,
  printf('%.2f', closed_won / greatest(total_leads, 1) * 100)::DOUBLE AS overall_conversion,
  if(bool_or(has_value_field), printf('%.2f', sum(cents) / 100 / count(cents))::DOUBLE, 0)
    AS avg_deal_value,
  coalesce(sum(cents), 0) / 100 AS total_deal_value
FROM (
  SELECT
    request_date, customer_id, stage_name, date_text, deal_value,
    round(deal_value * 100)::BIGINT AS cents, bool_or(has_value_field) AS has_value_field
  FROM sales_records
  GROUP BY ALL
)
GROUP BY request_date
