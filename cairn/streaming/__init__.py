"""Change streams and file ingestion, consumed exactly once."""
