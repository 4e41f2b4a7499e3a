WITH caps AS (
  SELECT entity_id, poll_id, polled_at, ingest_seq, raw_json->>'$.text' AS text FROM bronze_items
  WHERE entity_type = 'comment' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
),
per AS (
  SELECT entity_id,
         arg_min(poll_id, (polled_at, ingest_seq)) AS first_poll_id,
         arg_min(text, (polled_at, ingest_seq)) AS first_text,
         arg_max(poll_id, (polled_at, ingest_seq)) AS last_poll_id,
         arg_max(text, (polled_at, ingest_seq)) AS last_text,
         count(DISTINCT text) + max(CASE WHEN text IS NULL THEN 1 ELSE 0 END) AS versions
  FROM caps GROUP BY entity_id
)
SELECT entity_id AS comment_id, first_poll_id, first_text, last_poll_id, last_text, versions::BIGINT AS versions
FROM per WHERE versions >= 2
