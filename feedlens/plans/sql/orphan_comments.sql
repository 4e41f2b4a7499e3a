SELECT comment_id, story_id, submitted_at, first_seen_at FROM comments
WHERE story_id NOT IN (SELECT story_id FROM story_snapshots)
