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
),
listings AS (
  SELECT poll_id, polled_at, listing, list_transform(json_extract(body, '$[*]'), lambda x: x::VARCHAR::BIGINT) AS ids
  FROM kinded WHERE kind = 'listing' AND json_valid(body) AND (json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true))
),
ranked AS (
  SELECT poll_id, polled_at, listing, unnest(generate_series(1, len(ids)))::INTEGER AS rank, unnest(ids) AS item_id
  FROM listings
),
items AS (
  SELECT poll_id, item_id, body, json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN (json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.id' AS BIGINT) IS NOT NULL) ELSE false END AS story_ok,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND (json_type(json_extract(body, '$.kids')) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(json_extract(body, '$.kids'), '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true))
              THEN list_transform(json_extract(body, '$.kids[*]'), lambda x: x::VARCHAR::BIGINT) END AS kids
  FROM kinded WHERE kind = 'item'
),
selected AS (
  SELECT r.poll_id, r.polled_at, r.listing, r.rank, r.item_id AS story_id, i.body, i.kids
  FROM ranked r JOIN items i ON i.poll_id = r.poll_id AND i.item_id = r.item_id AND i.story_ok
  WHERE r.rank <= 3
),
expanded AS (
  SELECT k.poll_id, k.listing, k.story_id, k.kid_pos, k.comment_id, i.body
  FROM (SELECT poll_id, listing, story_id, unnest(generate_series(1, len(kids)))::INTEGER AS kid_pos, unnest(kids) AS comment_id
        FROM selected WHERE kids IS NOT NULL) k
  JOIN items i ON i.poll_id = k.poll_id AND i.item_id = k.comment_id AND i.valid
),
numbers AS (
  SELECT poll_id, row_number() OVER (ORDER BY polled_at, poll_id) AS poll_number
  FROM (SELECT poll_id, min(polled_at) AS polled_at FROM api_responses GROUP BY poll_id)
)
SELECT poll_id, polled_at, 'story' AS entity_type, story_id AS entity_id, listing AS source_listing, body AS raw_json,
       (poll_number << 31) + (((CASE listing WHEN 'top' THEN 0 WHEN 'new' THEN 1 WHEN 'ask' THEN 2 ELSE 3 END) * 3 + rank - 1)::BIGINT << 23) AS ingest_seq
FROM selected JOIN numbers USING (poll_id)
UNION ALL
SELECT k.poll_id, s.polled_at, 'comment', k.comment_id, NULL, i.body,
       (poll_number << 31) + (((CASE s.listing WHEN 'top' THEN 0 WHEN 'new' THEN 1 WHEN 'ask' THEN 2 ELSE 3 END) * 3 + s.rank - 1)::BIGINT << 23) + k.kid_pos
FROM selected s
JOIN (SELECT poll_id, listing, rank, story_id, unnest(generate_series(1, len(kids)))::BIGINT AS kid_pos, unnest(kids) AS comment_id
      FROM selected WHERE kids IS NOT NULL) k
  ON k.poll_id = s.poll_id AND k.listing = s.listing AND k.rank = s.rank
JOIN items i ON i.poll_id = k.poll_id AND i.item_id = k.comment_id AND i.valid
JOIN numbers n ON n.poll_id = s.poll_id
