WITH known AS (SELECT customer_id FROM customer_accounts), counted AS (
  SELECT 'sales_events' AS table_name, count(*) AS checked_rows, MAP {
    'not_empty': 0,
    'no_negative_value': count(*) FILTER (deal_value < 0 OR deal_value IS NULL),
    'readable_date': count(*) - count(event_time),
    'listed_stage': count(*) - count(stage)
  } AS failures
  FROM clean_events LEFT JOIN funnel_stages ON stage_name = stage
  UNION ALL
  SELECT 'customer_accounts', count(*), MAP {
    'not_empty': 0,
    'no_negative_value': count(*) FILTER (mrr < 0 OR mrr IS NULL),
    'unique_id': count(*) FILTER (uses > 1)
  }
  FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS uses FROM clean_accounts)
  UNION ALL
  SELECT 'customer_logins', count(*), MAP {
    'not_empty': 0,
    'known_customer': count(*) FILTER ((customer_id IN (FROM known)) IS NOT TRUE)
  }
  FROM customer_logins
  UNION ALL
  SELECT 'customer_transactions', count(*), MAP {
    'not_empty': 0,
    'no_negative_value': count(*) FILTER (amount < 0 OR amount IS NULL),
    'unique_id': count(*) FILTER (uses > 1),
    'known_customer': count(*) FILTER ((customer_id IN (FROM known)) IS NOT TRUE)
  }
  FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS uses FROM payments)
)
SELECT *, if(check_name = 'not_empty', checked_rows > 0, failing_rows = 0) AS passed
FROM (
  SELECT
    table_name, unnest(map_keys(failures)) AS check_name, checked_rows,
    unnest(map_values(failures)) AS failing_rows
  FROM counted
)
