"""Fixed-schema readers for tables, file drops, topics and polled tables."""
