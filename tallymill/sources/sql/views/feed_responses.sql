SELECT
  * EXCLUDE (body),
  CASE WHEN http_status BETWEEN 200 AND 399 AND json_valid(body)
    THEN json_type(body) = 'OBJECT' ELSE false END AS usable,
  CASE WHEN usable THEN json_extract(body, '$.' || feed) END AS content
FROM (
  SELECT 'records' AS feed, * FROM sales_payloads
  UNION ALL BY NAME
  SELECT 'data' AS feed, * FROM vendor_payloads
)
