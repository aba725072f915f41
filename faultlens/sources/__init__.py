"""Data sources: Parquet tables, trace shards, log folders and topics."""
