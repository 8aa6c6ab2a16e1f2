"""Idempotent ingestion of live events."""
