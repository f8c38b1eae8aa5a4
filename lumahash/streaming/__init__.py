"""Structured Streaming jobs over the ingest log and the folder's change feed."""
