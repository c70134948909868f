SELECT
  grain,
  date_trunc(nullif(grain, 'all'), event_day)::DATE AS period_start,
  count(DISTINCT customer_id) AS total_leads,
  count(DISTINCT customer_id) FILTER (stage_name = 'Closed Won') AS closed_won,
  closed_won / greatest(total_leads, 1) * 100 AS overall_conversion,
  avg(cents) / 100 AS avg_deal_value,
  coalesce(sum(cents), 0) / 100 AS total_deal_value
FROM unique_events, unnest(['month', 'quarter', 'year', 'all']) AS grains(grain)
WHERE event_day IS NOT NULL
GROUP BY 1, 2
