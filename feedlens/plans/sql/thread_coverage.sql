WITH latest AS (
  SELECT * FROM story_snapshots
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT l.story_id, l.comment_count AS reported,
  (SELECT count(*) FROM comments c WHERE c.story_id = l.story_id) AS stored,
  (SELECT count(text) FROM comments c WHERE c.story_id = l.story_id) AS stored_with_text,
  (SELECT count(DISTINCT author) FROM comments c WHERE c.story_id = l.story_id) AS authors
FROM latest l
