SELECT DISTINCT ON (ingest_seq) * FROM bronze_items
