"""End-to-end jobs: ingestion, loading, analytics rebuilds and their reports."""
