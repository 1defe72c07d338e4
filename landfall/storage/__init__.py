"""Sinks, catalog helpers and stored tables. This package never overwrites or deletes files."""
