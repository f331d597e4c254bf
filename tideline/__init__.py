"""tideline: event analytics on Spark.

Dynamic alert rules over trailing windows, reconciliation of paired streams,
top-N of sliding windows, dimension enrichment, keyed upserts and change-log
reports, and count- and threshold-based sequence operators. Every job is a
function from DataFrames to DataFrames built on Spark SQL and Structured
Streaming; the ``plans`` package binds them to the shop, payment and order
tables.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
