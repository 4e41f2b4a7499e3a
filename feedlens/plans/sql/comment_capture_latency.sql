SELECT (first_seen_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS comments,
  avg((epoch_us(first_seen_at) - epoch_us(submitted_at))::DOUBLE / 1000000.0::DOUBLE) AS mean_lag_s,
  max((epoch_us(first_seen_at) - epoch_us(submitted_at)) // 1000000)::BIGINT AS max_lag_s,
  count(*) FILTER (WHERE first_seen_at < submitted_at) AS negative,
  count(*) FILTER (WHERE epoch_us(first_seen_at) - epoch_us(submitted_at) > 86400000000) AS over_24h
FROM comments GROUP BY ALL
