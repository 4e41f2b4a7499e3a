SELECT comment_id, story_id, submitted_at, first_seen_at,
  (epoch_us(first_seen_at) - epoch_us(submitted_at))::DOUBLE / 1000000.0::DOUBLE / 3600.0::DOUBLE AS lag_hours
FROM comments WHERE (epoch_us(first_seen_at) - epoch_us(submitted_at)) > 86400000000
