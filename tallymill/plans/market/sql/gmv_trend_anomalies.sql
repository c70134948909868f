WITH weekly AS (
  SELECT week_ending, category, vendor_source, sum(cents) / 100 AS total_gmv
  FROM clean_reports WHERE category IS NOT NULL AND gmv IS NOT NULL GROUP BY ALL
)
SELECT
  w.*,
  count(h.total_gmv)::INT AS history_weeks,
  avg(h.total_gmv) AS baseline_gmv,
  CASE WHEN history_weeks >= 4 AND count(DISTINCT h.total_gmv) > 1
    THEN (w.total_gmv - baseline_gmv) / stddev_samp(h.total_gmv) END AS z_score,
  coalesce(z_score NOT BETWEEN -3 AND 3, false) AS is_anomaly
FROM weekly AS w
LEFT JOIN weekly AS h
  ON h.category = w.category AND h.vendor_source = w.vendor_source
  AND h.week_ending BETWEEN w.week_ending - 56 AND w.week_ending - 1
GROUP BY 1, 2, 3, 4
