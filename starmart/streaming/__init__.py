"""Structured Streaming ingest of export files and running aggregates."""
