WITH vendor_weeks AS (
  SELECT DISTINCT week_ending, vendor
  FROM vendor_payloads,
    unnest(['vendor_amber', 'vendor_birch', 'vendor_cobalt', 'vendor_dune']) AS listed(vendor)
), due(table_name, run_date, vendor) AS (
  SELECT DISTINCT 'analytics_output.sales_funnel_daily', request_date, NULL FROM sales_payloads
  UNION ALL SELECT 'analytics_output.churn_risk_scores', DATE '2025-06-30', NULL
  UNION ALL SELECT 'competitive_insights.vendor_raw_weekly', * FROM vendor_weeks
  UNION ALL SELECT 'competitive_insights.gmv_by_category_weekly', * FROM vendor_weeks
), stored(name, day, source, amount) AS (
  SELECT 'analytics_output.sales_funnel_daily', request_date, NULL,
    100 * count(DISTINCT customer_id) FILTER (stage_name = stage)
  FROM sales_records, funnel_stages GROUP BY request_date, stage
  UNION ALL
  SELECT 'analytics_output.churn_risk_scores', DATE '2025-06-30', NULL,
    round(mrr * weight * 100)::BIGINT
  FROM joined_activity JOIN tier_bands ON coalesce(days_since_login, 0) BETWEEN from_days AND to_days
  UNION ALL
  SELECT 'competitive_insights.vendor_raw_weekly', week_ending, vendor_source,
    round(gmv * 100)::BIGINT
  FROM merged_records
  UNION ALL
  SELECT 'competitive_insights.gmv_by_category_weekly', week_ending, vendor_source,
    sum(round(gmv * 100)::BIGINT)
  FROM merged_records
  WHERE category IS NOT NULL AND week_ending IN (
    SELECT week_ending FROM vendor_records
    WHERE list_contains(fields, 'gmv') AND vendor_source IN (SELECT vendor FROM vendor_weeks)
  )
  GROUP BY week_ending, vendor_source, category
)
SELECT
  table_name, run_date, vendor AS vendor_source, count(name) AS stored_rows,
  coalesce(sum(amount), 0) / 100 AS measure_total
FROM due
LEFT JOIN stored ON name = table_name AND day = run_date AND source IS NOT DISTINCT FROM vendor
GROUP BY ALL
