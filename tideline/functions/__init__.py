"""Column expressions built from Spark's own functions: text, time, JSON and comparisons."""
