"""The normalized warehouse: eight tables with natural keys, deduplicated by keeping the first record per key."""
