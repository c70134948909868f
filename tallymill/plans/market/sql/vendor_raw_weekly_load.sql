SELECT
  vendor_source, week_ending,
  CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND date_text NOT LIKE '0000%' THEN try_cast(date_text AS TIMESTAMP)::DATE END AS report_date,
  category, competitor, gmv, avg_price, traffic, inventory,
  year(report_date)::INT AS report_date_year,
  month(report_date)::INT AS report_date_month,
  quarter(report_date)::INT AS report_date_quarter,
  week(report_date)::INT AS report_date_week,
  dayname(report_date) AS report_date_weekday
FROM merged_records
