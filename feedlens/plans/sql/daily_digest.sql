WITH days AS (
  SELECT story_id, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day,
         arg_min(score, (polled_at, poll_id)) AS first, arg_max(score, (polled_at, poll_id)) AS last,
         arg_max(struct_pack(title := title, url := url), (polled_at, poll_id)) AS shown
  FROM story_snapshots GROUP BY ALL
),
gains AS (
  SELECT day, story_id, shown, greatest(last::BIGINT - coalesce(lag(last) OVER (PARTITION BY story_id ORDER BY day), first), 0) AS points
  FROM days
),
leaders AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY points DESC, story_id) AS rank FROM gains WHERE points > 0
  QUALIFY rank <= 5
),
said AS (
  SELECT l.day, l.story_id, c.text
  FROM leaders l JOIN comments c ON c.story_id = l.story_id AND CAST(c.submitted_at AT TIME ZONE 'UTC' AS DATE) = l.day
),
stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
words AS (
  SELECT day, story_id, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM said WHERE text IS NOT NULL
),
counts AS (
  SELECT day, story_id, keyword, count(*) AS n FROM words
  WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL) GROUP BY ALL
),
common AS (
  SELECT day, story_id, list(keyword ORDER BY n DESC, keyword)[1:5] AS keywords FROM counts GROUP BY ALL
)
SELECT l.day, l.rank::INTEGER AS rank, l.story_id, l.shown.title AS title, l.shown.url AS url, l.points,
       (SELECT count(*) FROM said s WHERE s.day = l.day AND s.story_id = l.story_id) AS comments,
       coalesce(c.keywords, []::VARCHAR[]) AS keywords
FROM leaders l LEFT JOIN common c ON c.day = l.day AND c.story_id = l.story_id
