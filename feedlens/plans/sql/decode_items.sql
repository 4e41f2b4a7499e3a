WITH accepted AS (
  SELECT DISTINCT * FROM api_responses WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
),
kinded AS (
  SELECT *,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN 'listing'
         WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN 'item' ELSE 'other' END AS kind,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN regexp_extract(path, '^/(top|new|ask|show)stories\.json$', 1) END AS listing,
    CASE WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN TRY_CAST(regexp_extract(path, '^/item/([0-9]+)\.json$', 1) AS BIGINT) END AS item_id
  FROM accepted
)
, objs AS (
  SELECT poll_id, item_id, body FROM kinded
  WHERE kind = 'item' AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT poll_id, path_id, id, "type", "by", "time", "text", dead, deleted, parent, kids, url, score, title, descendants FROM (
SELECT poll_id, item_id AS path_id, TRY_CAST(body->>'$.id' AS BIGINT) AS id,
       CASE WHEN json_type(body, '$.type') = 'VARCHAR' THEN body->>'$.type' END AS "type",
       CASE WHEN json_type(body, '$.by') = 'VARCHAR' THEN body->>'$.by' END AS "by",
       CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN body->>'$.text' END AS "text",
       CASE WHEN json_type(body, '$.url') = 'VARCHAR' THEN body->>'$.url' END AS "url",
       CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN body->>'$.title' END AS "title",
       CASE WHEN (json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.time' AS BIGINT) IS NOT NULL) THEN TRY_CAST(body->>'$.time' AS BIGINT) END AS "time",
       CASE WHEN (json_type(body, '$.parent') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.parent' AS BIGINT) IS NOT NULL) THEN TRY_CAST(body->>'$.parent' AS BIGINT) END AS "parent",
       CASE WHEN (json_type(body, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.score' AS INTEGER) IS NOT NULL) THEN TRY_CAST(body->>'$.score' AS INTEGER) END AS "score",
       CASE WHEN (json_type(body, '$.descendants') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.descendants' AS INTEGER) IS NOT NULL) THEN TRY_CAST(body->>'$.descendants' AS INTEGER) END AS "descendants",
       CASE WHEN json_type(body, '$.dead') = 'BOOLEAN' THEN (body->>'$.dead') = 'true' END AS "dead",
       CASE WHEN json_type(body, '$.deleted') = 'BOOLEAN' THEN (body->>'$.deleted') = 'true' END AS "deleted",
       CASE WHEN (json_type(json_extract(body, '$.kids')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(json_extract(body, '$.kids'), '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)) THEN list_transform(json_extract(body, '$.kids[*]'), lambda x: x::VARCHAR::BIGINT) END AS "kids"
FROM objs
WHERE json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.id' AS BIGINT) IS NOT NULL AND (NOT coalesce(json_type(body, '$.type'), 'NULL') <> 'NULL' OR json_type(body, '$.type') = 'VARCHAR') AND (NOT coalesce(json_type(body, '$.by'), 'NULL') <> 'NULL' OR json_type(body, '$.by') = 'VARCHAR') AND (NOT coalesce(json_type(body, '$.text'), 'NULL') <> 'NULL' OR json_type(body, '$.text') = 'VARCHAR') AND (NOT coalesce(json_type(body, '$.url'), 'NULL') <> 'NULL' OR json_type(body, '$.url') = 'VARCHAR') AND (NOT coalesce(json_type(body, '$.title'), 'NULL') <> 'NULL' OR json_type(body, '$.title') = 'VARCHAR') AND (NOT coalesce(json_type(body, '$.time'), 'NULL') <> 'NULL' OR (json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.time' AS BIGINT) IS NOT NULL)) AND (NOT coalesce(json_type(body, '$.parent'), 'NULL') <> 'NULL' OR (json_type(body, '$.parent') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.parent' AS BIGINT) IS NOT NULL)) AND (NOT coalesce(json_type(body, '$.score'), 'NULL') <> 'NULL' OR (json_type(body, '$.score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.score' AS INTEGER) IS NOT NULL)) AND (NOT coalesce(json_type(body, '$.descendants'), 'NULL') <> 'NULL' OR (json_type(body, '$.descendants') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.descendants' AS INTEGER) IS NOT NULL)) AND (NOT coalesce(json_type(body, '$.dead'), 'NULL') <> 'NULL' OR json_type(body, '$.dead') = 'BOOLEAN') AND (NOT coalesce(json_type(body, '$.deleted'), 'NULL') <> 'NULL' OR json_type(body, '$.deleted') = 'BOOLEAN') AND (NOT coalesce(json_type(body, '$.kids'), 'NULL') <> 'NULL' OR (json_type(json_extract(body, '$.kids')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(json_extract(body, '$.kids'), '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)))
)
