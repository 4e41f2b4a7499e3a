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
usable AS (
  SELECT DISTINCT poll_id, listing FROM kinded WHERE kind = 'listing' AND json_valid(body) AND (json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true))
)
, rejects AS (
  SELECT poll_id, count(*) AS n FROM (
    SELECT *, CASE
      WHEN status NOT BETWEEN 200 AND 299 THEN 'status'
      WHEN kind = 'other' THEN NULL
      WHEN body IS NULL THEN 'null_body'
      WHEN NOT json_valid(body) THEN 'bad_json'
      WHEN kind = 'listing' AND NOT (json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)) THEN 'not_id_array'
      WHEN kind = 'item' AND json_type(body) <> 'OBJECT' THEN 'not_object'
      WHEN kind = 'item' AND NOT (json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.id' AS BIGINT) IS NOT NULL) THEN 'bad_id'
    END AS reason
    FROM (
  SELECT *,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN 'listing'
         WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN 'item' ELSE 'other' END AS kind,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN regexp_extract(path, '^/(top|new|ask|show)stories\.json$', 1) END AS listing,
    CASE WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN TRY_CAST(regexp_extract(path, '^/item/([0-9]+)\.json$', 1) AS BIGINT) END AS item_id
  FROM (SELECT DISTINCT * FROM api_responses)
)
  ) WHERE reason IS NOT NULL GROUP BY poll_id
)
SELECT p.poll_id,
  (SELECT count(*) FROM usable u WHERE u.poll_id = p.poll_id) AS listings,
  (SELECT count(*) FROM ranked r WHERE r.poll_id = p.poll_id AND r.rank <= 3) AS selected,
  (SELECT count(*) FROM selected s WHERE s.poll_id = p.poll_id) AS found,
  (SELECT coalesce(sum(coalesce(len(s.kids), 0)), 0) FROM selected s WHERE s.poll_id = p.poll_id)::BIGINT AS kids,
  (SELECT count(*) FROM expanded e WHERE e.poll_id = p.poll_id) AS comments,
  coalesce((SELECT n FROM rejects j WHERE j.poll_id = p.poll_id), 0) AS rejects
FROM (SELECT DISTINCT poll_id FROM api_responses) p
