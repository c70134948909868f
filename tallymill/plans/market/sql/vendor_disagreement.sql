WITH figures AS (
  SELECT category, week_ending, competitor, vendor_source, avg(gmv) AS gmv
  FROM clean_reports WHERE category IS NOT NULL AND competitor IS NOT NULL AND gmv > 0 GROUP BY ALL
), pairs AS (
  SELECT
    category, a.vendor_source AS vendor_a, b.vendor_source AS vendor_b, count(*) AS shared_cells,
    median(b.gmv / a.gmv) AS median_ratio,
    avg(200 * abs(a.gmv - b.gmv) / (a.gmv + b.gmv)) AS mean_gap_pct
  FROM figures AS a JOIN figures AS b USING (category, week_ending, competitor)
  WHERE a.vendor_source < b.vendor_source
  GROUP BY ALL
)
SELECT *, shared_cells / (
  SELECT count(DISTINCT (week_ending, competitor)) FROM figures
  WHERE category = pairs.category AND vendor_source IN (vendor_a, vendor_b)
) * 100 AS overlap_pct
FROM pairs
