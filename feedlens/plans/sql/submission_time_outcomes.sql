WITH stories AS (
  SELECT story_id, arg_max(submitted_at, (polled_at, poll_id)) AT TIME ZONE 'UTC' AS posted, max(score) AS score,
         max(comment_count) AS comments, bool_or(story_type = 'top') AS top
  FROM story_snapshots GROUP BY story_id
)
SELECT isodow(posted)::INTEGER AS weekday, hour(posted)::INTEGER AS hour, count(*) AS stories, avg(score) AS mean_peak_score,
       avg(comments) AS mean_peak_comments, avg(top::INTEGER) AS top_share
FROM stories GROUP BY ALL
