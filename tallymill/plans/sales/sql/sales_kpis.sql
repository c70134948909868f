SELECT
  count(DISTINCT customer_id) AS total_leads,
  count(DISTINCT customer_id) FILTER (stage_name = 'Closed Won') AS closed_won,
  printf('%.2f', closed_won / greatest(total_leads, 1) * 100)::DOUBLE AS overall_conversion,
  printf('%.2f', sum(cents) / 100 / count(cents))::DOUBLE AS avg_deal_value,
  coalesce(sum(cents), 0) / 100 AS total_deal_value
FROM unique_events
