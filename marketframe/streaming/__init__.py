"""Structured Streaming jobs: landing, decoding, deduplication, live bars, KPIs, summaries, alerts."""
