SELECT
  week_ending, category, vendor_source,
  coalesce(sum(round(gmv * 100)::BIGINT), 0) / 100 AS total_gmv
FROM merged_records
WHERE category IS NOT NULL
  AND week_ending IN (SELECT week_ending FROM vendor_records WHERE list_contains(fields, 'gmv'))
GROUP BY ALL
