"""Jobs that ingest database tables and API responses into the warehouse."""
