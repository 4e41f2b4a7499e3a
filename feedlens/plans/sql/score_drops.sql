SELECT story_id, poll_id, polled_at, prev_score, score, (prev_score - score)::INTEGER AS "drop" FROM (
  SELECT *, lag(score) OVER (PARTITION BY story_id ORDER BY polled_at, poll_id) AS prev_score FROM story_snapshots
) WHERE score < prev_score
