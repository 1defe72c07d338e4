"""DataFrame transformations for data quality checks, profiling, previews and run reports."""
