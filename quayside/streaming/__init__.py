"""The streaming ingest and its windowing rules for error lines."""
