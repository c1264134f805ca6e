"""Readers for landed inputs: Parquet extracts, files, databases, API payloads and message records."""
