WITH rows AS (SELECT DISTINCT ON (ingest_seq) * FROM bronze_items)
SELECT ingest_seq, entity_type, entity_id, poll_id,
  CASE WHEN NOT json_valid(raw_json) THEN 'bad_json'
       WHEN json_type(raw_json) <> 'OBJECT' THEN 'not_object'
       WHEN entity_type = 'story' AND NOT (json_type(raw_json, '$.title') IS NOT NULL AND json_type(raw_json, '$.title') <> 'NULL') THEN 'missing_title'
       WHEN NOT (json_type(raw_json, '$.time') IS NOT NULL AND json_type(raw_json, '$.time') <> 'NULL') THEN 'missing_time'
       WHEN entity_type = 'comment' AND NOT (json_type(raw_json, '$.parent') IS NOT NULL AND json_type(raw_json, '$.parent') <> 'NULL') THEN 'missing_parent'
       WHEN ((json_type(raw_json, '$.time') IS NOT NULL AND json_type(raw_json, '$.time') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) WHEN json_type(raw_json, '$.time') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.time', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.time' AS BIGINT) END) IS NULL) OR ((json_type(raw_json, '$.parent') IS NOT NULL AND json_type(raw_json, '$.parent') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.parent') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) WHEN json_type(raw_json, '$.parent') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.parent', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.parent' AS BIGINT) END) IS NULL) OR ((json_type(raw_json, '$.score') IS NOT NULL AND json_type(raw_json, '$.score') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) WHEN json_type(raw_json, '$.score') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.score', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.score' AS INTEGER) END) IS NULL) OR ((json_type(raw_json, '$.descendants') IS NOT NULL AND json_type(raw_json, '$.descendants') <> 'NULL') AND (CASE WHEN json_type(raw_json, '$.descendants') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) WHEN json_type(raw_json, '$.descendants') = 'VARCHAR' AND regexp_full_match(raw_json->>'$.descendants', '[+-]?[0-9]+') THEN TRY_CAST(raw_json->>'$.descendants' AS INTEGER) END) IS NULL) THEN 'bad_number'
  END AS reason
FROM rows
