WITH polls AS (
  SELECT poll_id, polled_at FROM story_snapshots
  UNION SELECT first_poll_id, first_seen_at FROM comments
  UNION SELECT poll_id, polled_at FROM bronze_items
)
SELECT p.poll_id, max(p.polled_at) AS polled_at,
  (SELECT count(*) FROM story_snapshots s WHERE s.poll_id = p.poll_id) AS snapshots,
  (SELECT count(*) FROM comments c WHERE c.first_poll_id = p.poll_id) AS new_comments,
  (SELECT count(*) FROM bronze_items b WHERE b.poll_id = p.poll_id) AS bronze_rows,
  (SELECT count(DISTINCT ingest_seq) FROM bronze_items b WHERE b.poll_id = p.poll_id) AS bronze_distinct
FROM polls p GROUP BY p.poll_id
