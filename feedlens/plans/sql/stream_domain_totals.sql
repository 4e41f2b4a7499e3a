SELECT domain, count(*) AS snapshots, count(DISTINCT story_id) AS stories, max(polled_at) AS last_polled_at
FROM story_snapshots WHERE domain IS NOT NULL GROUP BY domain
