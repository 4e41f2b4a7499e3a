WITH stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
words AS (
  SELECT comment_id, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM comments WHERE text IS NOT NULL
),
kept AS (SELECT * FROM words WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL))
SELECT (row_number() OVER (ORDER BY docs DESC, occurrences DESC, word ASC))::INTEGER AS rank, word, docs, occurrences
FROM (SELECT keyword AS word, count(DISTINCT comment_id) AS docs, count(*) AS occurrences FROM kept GROUP BY keyword)
QUALIFY rank <= 50
