SELECT week_ending, competitor, avg(avg_price) AS avg_pricing_index
FROM merged_records
WHERE competitor IS NOT NULL
  AND week_ending IN (SELECT week_ending FROM vendor_records WHERE list_has(fields, 'avg_price'))
GROUP BY ALL
