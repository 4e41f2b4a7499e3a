WITH snaps AS (SELECT story_id, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, polled_at, poll_id, score, domain FROM story_snapshots),
polled AS (SELECT DISTINCT story_id, day FROM snaps),
gains AS (
  SELECT p.day,
         (SELECT arg_max(s.domain, (s.polled_at, s.poll_id)) FROM snaps s WHERE s.story_id = p.story_id AND s.day <= p.day AND s.domain IS NOT NULL) AS domain,
         greatest(0,
           (SELECT arg_max(s.score, (s.polled_at, s.poll_id)) FROM snaps s WHERE s.story_id = p.story_id AND s.day = p.day)
           - coalesce((SELECT arg_max(s.score, (s.polled_at, s.poll_id)) FROM snaps s WHERE s.story_id = p.story_id AND s.day < p.day),
                      (SELECT arg_min(s.score, (s.polled_at, s.poll_id)) FROM snaps s WHERE s.story_id = p.story_id AND s.day = p.day))) AS gain
  FROM polled p
),
totals AS (SELECT day, sum(gain)::BIGINT AS day_points FROM gains GROUP BY day)
SELECT day, domain, count(*) AS stories, sum(gain)::BIGINT AS points, day_points, CASE WHEN day_points > 0 THEN sum(gain) / day_points END AS share
FROM gains JOIN totals USING (day) WHERE domain IS NOT NULL GROUP BY day, domain, day_points
