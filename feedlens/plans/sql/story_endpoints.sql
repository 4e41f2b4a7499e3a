WITH w AS (
  SELECT * FROM story_snapshots
  WHERE polled_at >= {{AS_OF}} - INTERVAL 24 HOUR AND polled_at <= {{AS_OF}}
),
ends AS (
  SELECT story_id,
         arg_min(score, (polled_at, poll_id)) AS first_score,
         arg_max(score, (polled_at, poll_id)) AS last_score,
         arg_min(comment_count, (polled_at, poll_id)) AS first_comments,
         arg_max(comment_count, (polled_at, poll_id)) AS last_comments,
         min(submitted_at) AS submitted_at,
         max(polled_at) AS latest_polled_at,
         count(*) AS snapshot_count
  FROM w GROUP BY story_id
)
SELECT * FROM ends
