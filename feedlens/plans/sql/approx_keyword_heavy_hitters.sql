WITH stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
words AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM comments WHERE text IS NOT NULL
),
counts AS (
  SELECT keyword, count(*) AS est_count FROM words
  WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
  GROUP BY keyword
)
SELECT keyword, est_count FROM counts WHERE est_count >= 0.005 * (SELECT sum(est_count) FROM counts)
