"""Structured Streaming jobs that keep the extract, staging and the rent summary current."""
