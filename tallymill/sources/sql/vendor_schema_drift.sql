WITH spellings AS (
  SELECT
    vendor_source, week_ending, raw_name, field AS clean_name, count(*) AS records,
    count(*) FILTER (kind = 'NULL') AS null_values, count(*) FILTER (is_number) AS number_values,
    count(words) AS text_values
  FROM feed_fields WHERE feed = 'data' GROUP BY ALL
)
SELECT *, coalesce((
  SELECT bool_and(raw_name IS DISTINCT FROM s.raw_name) FROM spellings
  WHERE vendor_source = s.vendor_source AND week_ending < s.week_ending
), false) AS is_new
FROM spellings AS s
WHERE raw_name IS NOT NULL
