WITH kinded AS (
  SELECT *,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN 'listing'
         WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN 'item' ELSE 'other' END AS kind,
    CASE WHEN regexp_matches(path, '^/(top|new|ask|show)stories\.json$') THEN regexp_extract(path, '^/(top|new|ask|show)stories\.json$', 1) END AS listing,
    CASE WHEN regexp_matches(path, '^/item/([0-9]+)\.json$') THEN TRY_CAST(regexp_extract(path, '^/item/([0-9]+)\.json$', 1) AS BIGINT) END AS item_id
  FROM (SELECT DISTINCT * FROM api_responses)
)
SELECT poll_id, path, status, reason FROM (
  SELECT *, CASE
    WHEN status NOT BETWEEN 200 AND 299 THEN 'status'
    WHEN kind = 'other' THEN NULL
    WHEN body IS NULL THEN 'null_body'
    WHEN NOT json_valid(body) THEN 'bad_json'
    WHEN kind = 'listing' AND NOT (json_type(body) = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(x::VARCHAR AS BIGINT) IS NOT NULL)), true)) THEN 'not_id_array'
    WHEN kind = 'item' AND json_type(body) <> 'OBJECT' THEN 'not_object'
    WHEN kind = 'item' AND NOT (json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(body->>'$.id' AS BIGINT) IS NOT NULL) THEN 'bad_id'
  END AS reason
  FROM kinded
) WHERE reason IS NOT NULL
