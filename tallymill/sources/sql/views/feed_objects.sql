SELECT * EXCLUDE (content, elements)
FROM (
  SELECT *, unnest(elements) AS object, generate_subscripts(elements, 1)::INT AS record_index
  FROM (SELECT *, json_extract(content, '$[*]') AS elements FROM feed_responses)
)
WHERE json_type(object) = 'OBJECT'
