"""Structured Streaming jobs. State is kept in Spark's state store, and results are written as plain Parquet."""
