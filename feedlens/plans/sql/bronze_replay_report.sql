WITH per_entity AS (
  SELECT poll_id, entity_type, entity_id, count(DISTINCT source_listing) AS listings
  FROM bronze_items GROUP BY ALL
)
SELECT b.poll_id, max(b.polled_at) AS polled_at, count(*) AS rows, count(DISTINCT b.ingest_seq) AS distinct_rows,
       count(*) - count(DISTINCT b.ingest_seq) AS repeated,
       count(DISTINCT b.entity_id) FILTER (WHERE b.entity_type = 'story') AS stories,
       count(DISTINCT b.entity_id) FILTER (WHERE b.entity_type = 'comment') AS comments,
       (SELECT count(*) FROM per_entity e WHERE e.poll_id = b.poll_id AND e.entity_type = 'story' AND e.listings >= 2) AS second_listing
FROM bronze_items b GROUP BY b.poll_id
