SELECT story_id, poll_id, polled_at, prev_title AS old_title, title AS new_title FROM (
  SELECT *, lag(title) OVER (PARTITION BY story_id ORDER BY polled_at, poll_id) AS prev_title FROM story_snapshots
) WHERE prev_title IS NOT NULL AND title IS DISTINCT FROM prev_title
