"""Jobs that ingest raw API responses."""
