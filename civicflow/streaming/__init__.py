"""Structured Streaming ingest of bus messages and stateful reports over them."""
