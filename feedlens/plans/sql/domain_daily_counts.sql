WITH latest AS (
  SELECT * FROM story_snapshots WHERE domain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT (submitted_at AT TIME ZONE 'UTC')::DATE AS day, domain, count(*) AS stories, avg(score) AS avg_score, max(score) AS max_score
FROM latest GROUP BY ALL
