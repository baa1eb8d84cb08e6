"""Declared table schemas, readers and restartable Parquet writers."""
