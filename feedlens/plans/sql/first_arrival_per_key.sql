SELECT poll_id, entity_type, entity_id, ingest_seq, source_listing, polled_at, raw_json
FROM bronze_items
QUALIFY row_number() OVER (PARTITION BY poll_id, entity_type, entity_id ORDER BY ingest_seq) = 1
