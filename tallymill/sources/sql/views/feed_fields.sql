-- One row per field of a record, and one with a null name for a record without fields.
SELECT
  * EXCLUDE (object, blank),
  replace(lower(trim(raw_name, blank)), ' ', '_') AS field,
  json_type(object, '/' || raw_name) AS kind,
  json_extract_string(object, '/' || raw_name) AS written,
  if(kind = 'VARCHAR', written, NULL) AS words,
  trim(words, blank) AS stripped,
  kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
  CASE WHEN (is_number OR regexp_full_match(words, '[+-]?\d+(\.\d+)?'))
    AND isfinite(try_cast(written AS DOUBLE)) THEN try_cast(written AS DOUBLE) END AS figure,
  if(figure = floor(figure), try_cast(written AS BIGINT), NULL) AS whole
FROM (
  SELECT *, unnest(if(len(json_keys(object)) = 0, [NULL], json_keys(object))) AS raw_name
  FROM feed_objects
), white_space
