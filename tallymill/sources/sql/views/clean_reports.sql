SELECT DISTINCT
  trim(r.vendor_source, blank) AS vendor_source,
  week_ending,
  trim(r.report_date, blank) AS date_text,
  CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS TIMESTAMP)::DATE END AS report_day,
  trim(r.category, blank) AS category,
  trim(r.competitor, blank) AS competitor,
  if(isfinite(r.gmv), r.gmv, NULL) AS gmv,
  if(isfinite(r.gmv), round(r.gmv * 100), NULL)::BIGINT AS cents,
  if(isfinite(r.avg_price), r.avg_price, NULL) AS avg_price,
  traffic,
  inventory
FROM vendor_reports AS r, white_space
