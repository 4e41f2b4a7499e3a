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
, vel AS (
  SELECT story_id,
         (last_score - first_score)::DOUBLE / greatest((epoch_us(latest_polled_at) - epoch_us(submitted_at))::DOUBLE / 3600000000.0::DOUBLE, 0.01::DOUBLE) AS points_per_hour,
         (last_comments - first_comments)::DOUBLE / greatest((epoch_us(latest_polled_at) - epoch_us(submitted_at))::DOUBLE / 3600000000.0::DOUBLE, 0.01::DOUBLE) AS comments_per_hour
  FROM ends WHERE snapshot_count >= 2
),
doms AS (
  SELECT story_id, domain FROM story_snapshots
  WHERE polled_at >= {{AS_OF}} - INTERVAL 24 HOUR AND polled_at <= {{AS_OF}} AND domain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT domain, count(*) AS stories, avg(points_per_hour) AS mean_pph, max(points_per_hour) AS max_pph, avg(comments_per_hour) AS mean_cph
FROM vel JOIN doms USING (story_id) GROUP BY domain
