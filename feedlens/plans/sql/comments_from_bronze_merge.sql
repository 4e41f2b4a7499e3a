WITH obj AS (
  SELECT * FROM bronze_items WHERE entity_type = 'comment' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
typed AS (
  SELECT ingest_seq, polled_at, poll_id, entity_id AS comment_id,
         CASE WHEN json_type(raw_json, '$.parent') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) WHEN json_type(raw_json, '$.parent') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.parent', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) END AS story_id,
         raw_json->>'$.by' AS author, raw_json->>'$.text' AS text,
         CASE WHEN json_type(raw_json, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) WHEN json_type(raw_json, '$.time') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.time', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) END AS t
  FROM obj
),
normalised AS (
  SELECT comment_id, story_id, author, text, to_timestamp(t) AS submitted_at, poll_id AS first_poll_id, polled_at AS first_seen_at
  FROM typed WHERE story_id IS NOT NULL AND t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY polled_at, ingest_seq) = 1
)
SELECT * FROM normalised n WHERE comment_id NOT IN (SELECT comment_id FROM comments)
