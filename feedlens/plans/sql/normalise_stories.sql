WITH obj AS (
  SELECT * FROM bronze_items WHERE entity_type = 'story' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
typed AS (
  SELECT ingest_seq, entity_id AS story_id, poll_id, polled_at,
         raw_json->>'$.title' AS title, raw_json->>'$.url' AS url, raw_json->>'$.by' AS author,
         (json_type(raw_json, '$.title') IS NOT NULL AND json_type(raw_json, '$.title') <> 'NULL') AS has_title, (json_type(raw_json, '$.time') IS NOT NULL AND json_type(raw_json, '$.time') <> 'NULL') AS has_time,
         ((json_type(raw_json, '$.score') IS NOT NULL AND json_type(raw_json, '$.score') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) WHEN json_type(raw_json, '$.score') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.score', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) END) IS NULL) OR ((json_type(raw_json, '$.descendants') IS NOT NULL AND json_type(raw_json, '$.descendants') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.descendants') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) WHEN json_type(raw_json, '$.descendants') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.descendants', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) END) IS NULL) OR ((json_type(raw_json, '$.time') IS NOT NULL AND json_type(raw_json, '$.time') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) WHEN json_type(raw_json, '$.time') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.time', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) END) IS NULL) AS bad,
         coalesce(CASE WHEN json_type(raw_json, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) WHEN json_type(raw_json, '$.score') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.score', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) END, 0) AS score,
         coalesce(CASE WHEN json_type(raw_json, '$.descendants') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) WHEN json_type(raw_json, '$.descendants') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.descendants', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) END, 0) AS comment_count,
         source_listing AS story_type,
         to_timestamp(CASE WHEN json_type(raw_json, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) WHEN json_type(raw_json, '$.time') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.time', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) END) AS submitted_at
  FROM obj
),
good AS (
  SELECT * FROM typed WHERE has_title AND has_time AND NOT bad
  QUALIFY row_number() OVER (PARTITION BY story_id, poll_id ORDER BY ingest_seq) = 1
),
normalised AS (
  SELECT story_id, poll_id, polled_at, title, url, CASE WHEN url IS NULL OR coalesce(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), '') = '' THEN NULL ELSE regexp_replace(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), '^www\.', '') END AS domain, author, score, comment_count, story_type, submitted_at
  FROM good
)
SELECT * FROM normalised
