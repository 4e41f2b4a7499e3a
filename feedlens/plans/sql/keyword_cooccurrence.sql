WITH titles AS (
  SELECT story_id AS id, title AS text, submitted_at AS ts FROM story_snapshots
  WHERE polled_at >= {{AS_OF}} - INTERVAL 7 DAY AND polled_at <= {{AS_OF}}
  QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY polled_at DESC, poll_id DESC) = 1
),
stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
words AS (
  SELECT id, ts, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM titles WHERE text IS NOT NULL
),
kept0 AS (SELECT * FROM words WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)),
kept AS (SELECT DISTINCT id, ts, keyword FROM kept0)
SELECT a.keyword AS a, b.keyword AS b, count(*) AS titles,
  count(*) FILTER (WHERE a.ts >= {{AS_OF}} - INTERVAL 24 HOUR) AS recent_titles
FROM kept a JOIN kept b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY ALL HAVING count(*) >= 3
