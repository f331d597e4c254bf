"""Documents drawn by how much they resemble a target set, from hashed runs of words.

Separators collapse to single spaces, and overlapping matches of one pattern for each length give the
spans of all runs of words, which are hashed into buckets. What a bucket gains is the
logarithm of its share in the target over its share in all documents. A document weighs the mean gain of its runs,
and Gumbel noise turns the highest sums of weight and noise into a random draw without replacement in
proportion to the exponential of the weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.session import new_run_dir

BUCKETS = 10_000
#: Runs of one up to so many words.
LONGEST = 2
#: Weights and scores are in thousandths.
SCALE = 1000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Bytes of UTF-8 as they count in words: a to z, 0 to 9 and all beyond ASCII; A to Z in lower case; the rest separates.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


@lru_cache
def run_pattern(n: int) -> regex.Pattern:
    """Matches ``n`` whole words between single spaces."""
    return regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1))


def hashed_runs(text: str | None, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[int, list[int]]:
    """The number of words of a text, and the bucket of each of its runs of words."""
    plain = b" ".join((text or "").encode().translate(WORD_BYTES).split())
    found = [zlib.crc32(run[0]) % buckets for n in range(1, longest + 1) for run in run_pattern(n).finditer(plain, overlapped=True)]
    return plain.count(b" ") + 1 if plain else 0, found


def with_runs(docs: DataFrame, key: str, text: str, longest: int, buckets: int) -> DataFrame:
    """``key``, ``words`` and ``runs`` (buckets) of each row."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start: start + 500]
                found = [hashed_runs(x, longest, buckets) for x in part["text"]]
                yield pd.DataFrame({"key": part["key"].array, "words": [x[0] for x in found], "runs": [x[1] for x in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(each, f"key {kind}, words long, runs array<int>")


def bucket_sizes(runs: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all rows fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found in batch["runs"]:
                np.add(total, np.bincount(found, minlength=buckets), out=total)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})[total > 0]

    rows = runs.select("runs").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(buckets, np.int64)
    sizes[rows["bucket"]] = rows["n"]
    return sizes


def bucket_gains(of_all: np.ndarray, of_target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's smoothed share in the target over that in all documents, in thousandths, rounded down."""
    size, target = int(of_all.sum()) + len(of_all), int(of_target.sum()) + len(of_target)
    return np.array([math.floor(SCALE * math.log((t + 1) * size / ((s + 1) * target)))
                     for s, t in zip(of_all.tolist(), of_target.tolist(), strict=True)], np.int64)


def mean_gain(runs: Column, gains: np.ndarray) -> Column:
    """The mean gain of a document's runs, rounded down; 0 without runs."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([int(gains[found].sum()) // len(found) if len(found) else 0 for found in batch], dtype="int64")

    each.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(each, "long")(runs)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-SCALE * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, seed: int = SEED,
             least_words: int = LEAST_WORDS, longest: int = LONGEST, buckets: int = BUCKETS) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row; undrawn rows have no rank.

    Drawn are ``percent`` of the rows with at least ``least_words`` words, those with the highest scores; ties go to
    the smaller key. Null and empty texts have weight 0 and are never drawn. Rows that share a key share their noise
    and are ranked one by one. Where the target is empty, common runs weigh least.
    """
    folder = new_run_dir(docs.sparkSession, "target-sample")
    with_runs(docs, key, text, longest, buckets).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    wanted = with_runs(target.withColumn("__none", F.lit(0)), "__none", text, longest, buckets)
    gains = bucket_gains(bucket_sizes(rows, buckets), bucket_sizes(wanted, buckets))
    scored = rows.select("key", F.size("runs").cast("long").alias("n_features"), (F.col("words") >= least_words).alias("fit"),
                         mean_gain(F.col("runs"), gains).alias("weight")).withColumn("score", F.col("weight") + noise(F.col("key"), seed))
    # Scores are whole numbers within a narrow range, so there are few of them, however many rows.
    levels = scored.where("fit").groupBy("score").agg(F.count("*").alias("n")).select(
        F.lit(True).alias("fit"), "score", F.sum("n").over(Window.orderBy(F.desc("score"))).alias("up_to"), "n",
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    place = F.col("up_to") - F.col("n") + F.row_number().over(Window.partitionBy("fit", "score").orderBy("key"))
    return scored.join(levels, ["fit", "score"], "left").select(
        F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("fit"), place).alias("place"), "drawn").select(
        key, "n_features", "weight", "score", F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
