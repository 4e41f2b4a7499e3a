WITH latest AS (
  SELECT * FROM story_snapshots
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
, acts AS (
  SELECT author, true AS is_story, score, submitted_at AS ts FROM latest WHERE author IS NOT NULL
  UNION ALL
  SELECT author, false, NULL, submitted_at FROM comments WHERE author IS NOT NULL
)
SELECT author, count(*) FILTER (WHERE is_story) AS stories, coalesce(sum(score), 0)::BIGINT AS total_score,
  max(score) AS best_score, count(*) FILTER (WHERE NOT is_story) AS comments, min(ts) AS first_at, max(ts) AS last_at
FROM acts GROUP BY author
