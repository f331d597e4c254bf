"""Frequent items of sliding windows from bounded, mergeable summaries.

Each map task counts its rows a block at a time, in panes that lie wholly inside or
outside of every window. Of a block it keeps per pane only the ``k`` largest counts,
each lowered by the (k+1)-th largest (a Misra-Gries
summary). Items lowered to 0 stay, so a window of equally rare items has a
top as well. Summaries merge by adding counts and pruning again, and the
lowering applied on the way is carried as ``slack``. The true count of every
item lies in [estimate, estimate + slack], and slack <= N / (k + 1) for a
window of N rows. Only ``k`` entries per pane and block cross the shuffle,
and a task holds no more than one block, however large the catalogue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.windows import sums_of_panes

#: So many counts a task holds at once.
BLOCK = 1 << 19

_PARTIAL = T.StructType([
    T.StructField("pane", T.LongType()),
    T.StructField("item", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("slack", T.LongType()),
])


def _counted(counts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(counts).groupby(["pane", "item"], sort=False)["cnt"].sum().reset_index()


def _summary(counts: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` largest counts of each pane, and a row without an item for what they were lowered by."""
    counts = counts.sort_values(["pane", "cnt"], ascending=[True, False], kind="stable")
    place = counts.groupby("pane").cumcount()
    cut = counts[place == k].set_index("pane")["cnt"]
    kept = counts[place < k]
    yield kept.assign(cnt=kept["cnt"] - kept["pane"].map(cut).fillna(0).astype("int64"), slack=0)
    yield pd.DataFrame({"pane": counts["pane"].unique(), "item": None, "cnt": 0}).assign(
        slack=lambda x: x["pane"].map(cut).fillna(0).astype("int64"))


def _partial_summaries(k: int, pane_s: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            counts = pd.DataFrame({"pane": batch["t"] // pane_s * pane_s, "item": batch["item"], "cnt": 1})
            held.append(_counted([counts]))
            size += len(held[-1])
            if size >= BLOCK:
                held = [_counted(held)]
                size = len(held[0])
                if size >= BLOCK // 2:
                    yield from _summary(held[0], k)
                    held, size = [], 0
        if size:
            yield from _summary(_counted(held), k)

    return run


def sliding_top_items(df: DataFrame, ts: str, item: str, size_s: int, slide_s: int, n: int, k: int) -> DataFrame:
    """Top ``n`` items of each window (``size_s`` long, every ``slide_s``) from ``k``-counter summaries.

    Output: ``window_end``, ``rank``, ``item_id``, ``view_count`` (an upper bound of the true count).
    """
    rows = df.select(F.unix_seconds(F.col(ts)).alias("t"), F.col(item).cast("long").alias("item"))
    partial = rows.mapInPandas(_partial_summaries(k, math.gcd(size_s, slide_s)), _PARTIAL)

    def in_windows(keys: list[str], value: str) -> DataFrame:
        panes = partial.where(F.col("item").isNotNull() if keys else F.col("item").isNull()).groupBy("pane", *keys).agg(F.sum(value).alias(value))
        summed = sums_of_panes(panes.withColumn("pane", F.timestamp_seconds("pane")), "pane", keys, [value], f"{size_s} seconds", f"{slide_s} seconds")
        return summed.select(F.unix_seconds("window_end").alias("window_end_s"), *keys, value)

    items, meta = in_windows(["item"], "cnt"), in_windows([], "slack")
    w = Window.partitionBy("window_end_s").orderBy(F.col("cnt").desc(), F.col("item"))
    ranked = items.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k + 1)
    cut = ranked.where(F.col("_r") == k + 1).select("window_end_s", F.col("cnt").alias("_cut"))
    kept = (ranked.where(F.col("_r") <= k)
            .join(cut, "window_end_s", "left")
            .withColumn("cnt", F.col("cnt") - F.coalesce(F.col("_cut"), F.lit(0))))
    merged = (kept.join(meta, "window_end_s")
              .withColumn("slack", F.col("slack") + F.coalesce(F.col("_cut"), F.lit(0))))
    upper: Column = (F.col("cnt") + F.col("slack")).cast("long")
    top = (merged.withColumn("view_count", upper)
           .withColumn("rank", F.row_number().over(
               Window.partitionBy("window_end_s").orderBy(F.col("view_count").desc(), F.col("item"))).cast("long"))
           .where(F.col("rank") <= n))
    return top.select(F.timestamp_seconds("window_end_s").alias("window_end"), "rank",
                      F.col("item").alias("item_id"), "view_count")
