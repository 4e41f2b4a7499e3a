WITH polls AS (
  SELECT poll_id, polled_at, row_number() OVER (ORDER BY polled_at, poll_id) AS n FROM (SELECT DISTINCT poll_id, polled_at FROM story_snapshots)
),
s AS (SELECT DISTINCT s.story_id, p.poll_id, p.polled_at, p.n FROM story_snapshots s JOIN polls p USING (poll_id, polled_at))
SELECT p.poll_id, p.polled_at,
  (SELECT count(*) FROM s WHERE s.n = p.n) AS stories,
  (SELECT count(*) FROM s a JOIN s b ON a.story_id = b.story_id AND b.n = p.n - 1 WHERE a.n = p.n) AS kept,
  (SELECT count(*) FROM s a WHERE a.n = p.n AND NOT EXISTS (SELECT 1 FROM s b WHERE b.story_id = a.story_id AND b.n < p.n)) AS new_stories,
  (SELECT count(*) FROM s b WHERE b.n = p.n - 1 AND NOT EXISTS (SELECT 1 FROM s a WHERE a.story_id = b.story_id AND a.n = p.n)) AS dropped
FROM polls p
