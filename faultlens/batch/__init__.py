"""Batch jobs that write tables: trace ingestion, backfills and metrics store maintenance."""
