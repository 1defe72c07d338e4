"""Streaming ingestion and data quality checks over incoming files.

Late data is always accepted, so no watermarks are used. Results are independent of arrival order,
batch sizes and restarts.
"""
