WITH weekly AS (
  SELECT week_ending, category, vendor_source, coalesce(sum(cents), 0) AS cents
  FROM clean_reports WHERE category IS NOT NULL GROUP BY ALL
)
SELECT
  week_ending, category, vendor_source, cents / 100 AS total_gmv, former / 100 AS prev_gmv,
  (cents - former) / 100 AS gmv_change, gmv_change / nullif(prev_gmv, 0) * 100 AS change_pct
FROM weekly
LEFT JOIN (
  SELECT week_ending + 7 AS week_ending, category, vendor_source, cents AS former FROM weekly
) USING (week_ending, category, vendor_source)
