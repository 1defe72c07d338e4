"""Multi-job Spark workflows that write to storage: loads, merges and repairs."""
