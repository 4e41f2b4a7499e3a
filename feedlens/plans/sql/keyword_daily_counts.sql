WITH latest AS (
  SELECT * FROM story_snapshots
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
),
stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
corpus AS (
  SELECT true AS is_title, title AS text, submitted_at AS ts FROM latest
  UNION ALL SELECT false, text, submitted_at FROM comments
),
words AS (
  SELECT is_title, ts, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM corpus WHERE text IS NOT NULL
),
kept AS (SELECT * FROM words WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL))
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, keyword,
  count(*) FILTER (WHERE is_title) AS title_count, count(*) FILTER (WHERE NOT is_title) AS comment_count
FROM kept GROUP BY ALL
