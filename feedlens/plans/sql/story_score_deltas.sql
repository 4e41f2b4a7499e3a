SELECT story_id, poll_id, polled_at,
  lag(poll_id) OVER w AS prev_poll_id,
  (score - lag(score) OVER w)::INTEGER AS score_delta,
  (comment_count - lag(comment_count) OVER w)::INTEGER AS comments_delta,
  (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w))::DOUBLE / 3600000000.0::DOUBLE AS hours
FROM story_snapshots
WINDOW w AS (PARTITION BY story_id ORDER BY polled_at, poll_id)
