WITH latest AS (
  SELECT * FROM story_snapshots
  WHERE polled_at >= {{AS_OF}} - INTERVAL 7 DAY AND polled_at <= {{AS_OF}} AND domain IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
),
counts AS (
  SELECT domain,
         count(*) FILTER (WHERE submitted_at >= {{AS_OF}} - INTERVAL 24 HOUR) AS recent_count,
         avg(score) FILTER (WHERE submitted_at >= {{AS_OF}} - INTERVAL 24 HOUR) AS recent_avg_score,
         count(*) FILTER (WHERE submitted_at < {{AS_OF}} - INTERVAL 24 HOUR) AS baseline_count
  FROM latest GROUP BY domain
),
stats AS (
  SELECT domain, recent_count AS story_count, coalesce(recent_avg_score, 0)::DOUBLE AS avg_score,
         CASE WHEN 70 * recent_count > 11 * baseline_count THEN 'rising'
              WHEN 70 * recent_count < 9 * baseline_count THEN 'falling'
              ELSE 'flat' END AS trend_direction
  FROM counts WHERE recent_count > 0
)
SELECT domain, recent_count, recent_avg_score, baseline_count FROM counts
