SELECT story_id, min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at, count(*) AS sightings,
  max(score) AS peak_score,
  arg_max(score, (polled_at, poll_id)) AS final_score,
  arg_max(comment_count, (polled_at, poll_id)) AS final_comments,
  count(DISTINCT story_type) AS listings,
  (epoch_us(max(polled_at)) - epoch_us(min(polled_at)))::DOUBLE / 3600000000.0::DOUBLE AS hours_listed,
  (epoch_us(min(polled_at)) - epoch_us(arg_min(submitted_at, (polled_at, poll_id))))::DOUBLE / 3600000000.0::DOUBLE AS submit_to_first_hours
FROM story_snapshots GROUP BY story_id
