"""Composed jobs: refreshes, incremental loads and the named job entry points."""
