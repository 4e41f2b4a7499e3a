WITH urls AS (
  SELECT DISTINCT raw_json->>'$.url' AS url FROM bronze_items
  WHERE entity_type = 'story' AND json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
    AND json_type(raw_json, '$.url') = 'VARCHAR'
)
SELECT url, CASE WHEN url IS NULL OR coalesce(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), '') = '' THEN NULL ELSE regexp_replace(regexp_extract(url, '^(?:https?://)?([^/:]+)', 1), '^www\.', '') END AS domain FROM urls
