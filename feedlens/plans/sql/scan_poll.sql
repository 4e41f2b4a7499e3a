SELECT * FROM bronze_items
WHERE entity_type = 'story'
  AND poll_id = (SELECT poll_id FROM bronze_items ORDER BY polled_at DESC, poll_id DESC LIMIT 1)
