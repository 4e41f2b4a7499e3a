WITH polls AS (
  SELECT DISTINCT poll_id AS label, polled_at AS as_of FROM story_snapshots WHERE polled_at <= {{AS_OF}}
),
stop AS (SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word) UNION SELECT word FROM extra_stopwords),
titles AS (
  SELECT p.label, p.as_of, s.title AS text, s.submitted_at AS ts FROM polls p JOIN story_snapshots s
    ON s.polled_at >= p.as_of - INTERVAL 7 DAY AND s.polled_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY p.label, s.story_id ORDER BY s.polled_at DESC, s.poll_id DESC) = 1
),
title_words AS (
  SELECT label, as_of, ts, unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM titles
),
comment_words AS (
  SELECT comment_id, submitted_at AS ts, first_seen_at,
         unnest(regexp_split_to_array(regexp_replace(lower(text), '[^a-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+')) AS keyword
  FROM comments WHERE text IS NOT NULL
),
comment_kept AS (
  SELECT ts, first_seen_at, keyword, count(*) AS k FROM comment_words
  WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL) GROUP BY ALL
),
tokens AS (
  SELECT label, as_of, keyword, ts, 1 AS k FROM title_words
  WHERE length(keyword) >= 3 AND keyword NOT IN (SELECT word FROM stop WHERE word IS NOT NULL)
  UNION ALL
  SELECT p.label, p.as_of, c.keyword, c.ts, c.k FROM polls p JOIN comment_kept c
    ON c.ts >= p.as_of - INTERVAL 7 DAY AND c.first_seen_at <= p.as_of
),
counts AS (
  SELECT label, as_of, keyword,
         sum(k) FILTER (WHERE ts >= as_of - INTERVAL 24 HOUR)::BIGINT AS recent_count,
         coalesce(sum(k) FILTER (WHERE ts < as_of - INTERVAL 24 HOUR), 0)::BIGINT AS baseline_count
  FROM tokens GROUP BY ALL
),
hist AS (
  SELECT keyword, label AS poll_id, recent_count, baseline_count,
         (7 * recent_count - baseline_count)::DOUBLE / 168 AS spike_score, as_of AS computed_at
  FROM counts WHERE recent_count > 0
)
SELECT * FROM hist
