"""Data sources for a run: generators, records, stored tables and untyped JSON."""
