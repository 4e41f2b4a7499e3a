SELECT DISTINCT word FROM (
  SELECT word FROM (VALUES {{STOPWORDS}}) AS d(word)
  UNION ALL
  SELECT word FROM extra_stopwords
)
