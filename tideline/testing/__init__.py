"""Helpers for checking a job's DataFrame against SQL run by DuckDB over the same Parquet tables."""
