WITH kept AS (
  SELECT request_date, date_text, count(*) AS copies FROM sales_records
  GROUP BY request_date, customer_id, stage_name, date_text, deal_value
)
SELECT
  request_date,
  unusable_responses,
  coalesce(sum(copies), 0)::BIGINT AS records_extracted,
  records_extracted - count(copies) AS duplicates_removed,
  count(copies) - count(try_cast(date_text AS TIMESTAMP)) FILTER (
    regexp_full_match(date_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND date_text NOT LIKE '0000%'
  ) AS unreadable_dates
FROM (
  SELECT request_date, count(*) FILTER (NOT usable) AS unusable_responses
  FROM feed_responses WHERE feed = 'records' GROUP BY request_date
)
LEFT JOIN kept USING (request_date)
GROUP BY request_date, unusable_responses
