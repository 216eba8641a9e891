"""Reusable DataFrame operators: dense keys, lookups, first row per key,
quality checks and profiles."""
