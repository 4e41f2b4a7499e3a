SELECT 'bronze_items' AS store, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(n)::BIGINT AS rows_before, count(*) AS rows_after
FROM (SELECT *, count(*) AS n FROM bronze_items GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT 'story_snapshots', CAST(polled_at AT TIME ZONE 'UTC' AS DATE), sum(n)::BIGINT, count(*)
FROM (SELECT *, count(*) AS n FROM story_snapshots GROUP BY ALL) GROUP BY ALL
UNION ALL
SELECT 'comments', CAST(submitted_at AT TIME ZONE 'UTC' AS DATE), sum(n)::BIGINT, count(*)
FROM (SELECT *, count(*) AS n FROM comments GROUP BY ALL) GROUP BY ALL
