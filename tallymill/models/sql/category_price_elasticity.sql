WITH centred AS (
  SELECT
    category, vendor_source, competitor,
    ln(avg_price) - avg(ln(avg_price)) OVER series AS x,
    ln(gmv / avg_price) - avg(ln(gmv / avg_price)) OVER series AS y,
    min(avg_price) OVER series < avg_price AS dearer
  FROM clean_reports
  WHERE category IS NOT NULL AND competitor IS NOT NULL AND gmv > 0 AND avg_price > 0
  WINDOW series AS (PARTITION BY category, vendor_source, competitor)
), slopes AS (
  SELECT category, if(bool_or(dearer), sum(x * y) / sum(x * x), NULL) AS elasticity
  FROM centred GROUP BY category
)
SELECT
  category, count(*) AS observations, count(DISTINCT (vendor_source, competitor)) AS series_count,
  elasticity,
  CASE WHEN observations - series_count > 1 THEN
    sqrt(sum((y - elasticity * x) ** 2) / (observations - series_count - 1) / sum(x * x))
  END AS std_error
FROM centred JOIN slopes USING (category)
GROUP BY category, elasticity
