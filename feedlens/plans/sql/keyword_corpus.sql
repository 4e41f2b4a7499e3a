SELECT 'title' AS source, story_id AS id, title AS text, submitted_at AS ts
FROM (
  SELECT * FROM story_snapshots
  WHERE polled_at >= {{AS_OF}} - INTERVAL 7 DAY AND polled_at <= {{AS_OF}}
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
UNION ALL
SELECT 'comment', comment_id, text, submitted_at
FROM comments
WHERE submitted_at >= {{AS_OF}} - INTERVAL 7 DAY AND first_seen_at <= {{AS_OF}}
