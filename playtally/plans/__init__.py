"""Batch jobs that modify persisted state. Each is safe to retry after a failure."""
