"""Reports and ingest kept current with Structured Streaming."""
