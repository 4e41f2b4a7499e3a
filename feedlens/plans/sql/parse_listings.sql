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
)
SELECT poll_id, polled_at, listing, rank, item_id FROM ranked
