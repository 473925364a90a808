"""Sales record ingestion: reading export files, parsing fields and deduplicating order lines."""
