"""Structured Streaming forms of the ingest and detector jobs."""
