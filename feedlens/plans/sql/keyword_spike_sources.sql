WITH texts AS (
  SELECT 'title' AS source, story_id, title AS text, submitted_at AS ts
  FROM (
    SELECT * FROM story_snapshots
    WHERE polled_at >= {{AS_OF}} - INTERVAL 7 DAY AND polled_at <= {{AS_OF}}
    QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
  )
  UNION ALL
  SELECT 'comment', story_id, text, submitted_at FROM comments WHERE first_seen_at <= {{AS_OF}}
),
words AS (
  SELECT source, story_id, unnest(regexp_split_to_array(
           regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM texts WHERE text IS NOT NULL AND ts >= {{AS_OF}} - INTERVAL 24 HOUR
),
kept AS (
  SELECT * FROM words WHERE length(keyword) >= 3
    AND keyword NOT IN (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords WHERE word IS NOT NULL)
)
SELECT keyword, story_id, count(*) FILTER (WHERE source = 'title') AS title_count, count(*) FILTER (WHERE source = 'comment') AS comment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY keyword) AS share
FROM kept GROUP BY keyword, story_id
