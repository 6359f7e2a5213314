"""Table I/O: Parquet, CSV, delivered files, scratch storage and versioned tables."""
