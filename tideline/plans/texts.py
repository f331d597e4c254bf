"""Text feeds: tokens of documents and windowed word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import whitespace_tokens
from tideline.operators import windows
from tideline.session import new_run_dir
from tideline.sources.keyed import write_keyed
from tideline.sources.tables import read_table


def tokens(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per whitespace-separated token with its 0-based ``position``; case and Unicode kept."""
    return df.select(*keep, F.posexplode(whitespace_tokens(F.col(text))).alias("position", "word"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    d = read_table(spark, folder, "documents", ["doc_id", "text"])
    return tokens(d, "text", ["doc_id"]).select("doc_id", F.col("position").cast("int"), "word")


def word_counts(messages: DataFrame, text: str, ts: str, size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window of ``ts``: ``window_end``, ``word``, ``n``."""
    words = tokens(messages, text, [ts])
    counts = windows.window_counts(words, ts, ["word"], size, None, "n")
    return counts.select("window_end", "word", "n")


def word_count_table(spark: SparkSession, messages: DataFrame, text: str, ts: str) -> DataFrame:
    """Windowed word counts written to a table keyed by (window_end, word)."""
    return write_keyed(spark, word_counts(messages, text, ts), new_run_dir(spark, "word-count"),
                       ["window_end", "word"])
