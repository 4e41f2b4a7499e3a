WITH caps AS (
  SELECT entity_id, poll_id, polled_at, ingest_seq, raw_json FROM bronze_items
  WHERE entity_type = 'comment' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY polled_at DESC, ingest_seq DESC) = 1
)
SELECT entity_id AS comment_id, CASE WHEN json_type(raw_json, '$.parent') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) WHEN json_type(raw_json, '$.parent') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.parent', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) END AS parent,
       coalesce(json_type(raw_json, '$.deleted') = 'BOOLEAN' AND (raw_json->>'$.deleted') = 'true', false) AS deleted,
       coalesce(json_type(raw_json, '$.dead') = 'BOOLEAN' AND (raw_json->>'$.dead') = 'true', false) AS dead,
       poll_id
FROM caps
WHERE coalesce(json_type(raw_json, '$.deleted') = 'BOOLEAN' AND (raw_json->>'$.deleted') = 'true', false)
   OR coalesce(json_type(raw_json, '$.dead') = 'BOOLEAN' AND (raw_json->>'$.dead') = 'true', false)
