"""Readers and writers: Parquet tables, delimited and text files, JSON lines, JDBC, streams."""
