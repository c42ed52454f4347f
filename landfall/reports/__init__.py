"""Read-only reports on topics, run histories, ingested tables and lake metadata."""
