WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) AS r FROM story_snapshots
),
lost AS (SELECT story_id, polled_at AS lost_at FROM ranked WHERE r = 1 AND url IS NULL),
last_url AS (
  SELECT story_id, url AS last_url, domain AS last_domain FROM ranked WHERE url IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT l.story_id, u.last_url, u.last_domain, l.lost_at FROM lost l JOIN last_url u USING (story_id)
