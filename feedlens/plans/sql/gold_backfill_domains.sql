WITH polls AS (
  SELECT DISTINCT poll_id AS label, polled_at AS as_of FROM story_snapshots WHERE polled_at <= {{AS_OF}}
),
w AS (
  SELECT p.label, p.as_of, s.* FROM polls p JOIN story_snapshots s
    ON s.domain IS NOT NULL AND s.polled_at >= p.as_of - INTERVAL 7 DAY AND s.polled_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY p.label, s.story_id ORDER BY s.polled_at DESC, s.poll_id DESC) = 1
),
counts AS (
  SELECT label, as_of, domain,
         count(*) FILTER (WHERE submitted_at >= as_of - INTERVAL 24 HOUR) AS r,
         avg(score) FILTER (WHERE submitted_at >= as_of - INTERVAL 24 HOUR) AS a,
         count(*) FILTER (WHERE submitted_at < as_of - INTERVAL 24 HOUR) AS b
  FROM w GROUP BY ALL
),
hist AS (
  SELECT domain, label AS poll_id, as_of, r AS story_count, a::DOUBLE AS avg_score,
         CASE WHEN 70 * r > 11 * b THEN 'rising' WHEN 70 * r < 9 * b THEN 'falling' ELSE 'flat' END AS trend_direction
  FROM counts WHERE r > 0
)
SELECT domain, poll_id, story_count, avg_score, trend_direction, as_of AS computed_at FROM hist
