"""Readers and writers for the raw, staging and curated zones."""
