SELECT
  week_ending, category, vendor_source,
  sum(traffic)::BIGINT AS total_traffic,
  sum(inventory)::BIGINT AS total_inventory,
  sum(cents) FILTER (traffic > 0) / 100 / sum(traffic) FILTER (traffic > 0 AND gmv IS NOT NULL)
    AS gmv_per_visit,
  avg((inventory = 0)::INT) * 100 AS stockout_pct
FROM clean_reports
WHERE category IS NOT NULL
GROUP BY ALL
