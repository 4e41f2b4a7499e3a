WITH hot AS (SELECT story_id FROM comments GROUP BY story_id ORDER BY count(*) DESC, story_id ASC LIMIT 1),
stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
words AS (
  SELECT story_id, comment_id, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM (SELECT * FROM comments WHERE story_id = (SELECT story_id FROM hot)) WHERE text IS NOT NULL
),
kept AS (SELECT * FROM words WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL))
SELECT story_id, keyword, count(*) AS occurrences, count(DISTINCT comment_id) AS comments FROM kept GROUP BY ALL
