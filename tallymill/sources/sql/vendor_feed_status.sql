SELECT
  vendor_source, week_ending,
  count(payload_id) AS responses,
  count(*) FILTER (usable) AS usable_responses,
  coalesce(sum(objects), 0)::BIGINT AS records,
  CASE WHEN responses = 0 THEN 'missing' WHEN usable_responses = 0 THEN 'failed'
    WHEN records = 0 THEN 'empty' ELSE 'ok' END AS feed_status,
  count(sum(objects)) OVER (PARTITION BY week_ending) > 0 AS week_loadable
FROM (SELECT DISTINCT vendor_source FROM vendor_payloads)
CROSS JOIN (SELECT DISTINCT week_ending FROM vendor_payloads)
LEFT JOIN feed_responses USING (vendor_source, week_ending)
LEFT JOIN (SELECT feed, payload_id, count(*) AS objects FROM feed_objects GROUP BY ALL)
  USING (feed, payload_id)
GROUP BY vendor_source, week_ending
