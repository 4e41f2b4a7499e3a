WITH corpus AS (
  SELECT 'title' AS source, story_id AS id, title AS text, submitted_at AS ts
  FROM (
    SELECT * FROM story_snapshots
    WHERE polled_at >= {{AS_OF}} - INTERVAL 7 DAY AND polled_at <= {{AS_OF}}
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
  )
  UNION ALL
  SELECT 'comment', comment_id, text, submitted_at
  FROM comments
  WHERE submitted_at >= {{AS_OF}} - INTERVAL 7 DAY AND first_seen_at <= {{AS_OF}}
),
stop AS (
  SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word)
  UNION SELECT word FROM extra_stopwords
),
words AS (
  SELECT source, id, ts,
         unnest(regexp_split_to_array(
           regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM corpus WHERE text IS NOT NULL
),
tokens AS (
  SELECT source, id, keyword, ts FROM words
WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
),
counts AS (
  SELECT keyword,
         count(*) FILTER (WHERE ts >= {{AS_OF}} - INTERVAL 24 HOUR) AS recent_count,
         count(*) FILTER (WHERE ts < {{AS_OF}} - INTERVAL 24 HOUR) AS baseline_count
  FROM tokens GROUP BY keyword
)
SELECT * FROM counts
