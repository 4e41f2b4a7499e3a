WITH polls AS (
  SELECT DISTINCT poll_id AS label, polled_at AS as_of FROM story_snapshots WHERE polled_at <= {{AS_OF}}
),
w AS (
  SELECT p.label, p.as_of, s.* FROM polls p JOIN story_snapshots s
    ON s.polled_at >= p.as_of - INTERVAL 24 HOUR AND s.polled_at <= p.as_of
),
ends AS (
  SELECT label, as_of, story_id,
         arg_min(score, (polled_at, poll_id)) AS first_score, arg_max(score, (polled_at, poll_id)) AS last_score,
         arg_min(comment_count, (polled_at, poll_id)) AS first_comments, arg_max(comment_count, (polled_at, poll_id)) AS last_comments,
         min(submitted_at) AS submitted_at, max(polled_at) AS latest_polled_at, count(*) AS n
  FROM w GROUP BY ALL
)
SELECT story_id, label AS poll_id,
  (last_score - first_score)::DOUBLE / greatest((epoch_us(latest_polled_at) - epoch_us(submitted_at))::DOUBLE / 3600000000.0::DOUBLE, 0.01::DOUBLE) AS points_per_hour,
  (last_comments - first_comments)::DOUBLE / greatest((epoch_us(latest_polled_at) - epoch_us(submitted_at))::DOUBLE / 3600000000.0::DOUBLE, 0.01::DOUBLE) AS comments_per_hour,
  as_of AS computed_at
FROM ends WHERE n >= 2
