"""Partial-update merges: several feeds each own some columns of one row per key.

The last arrival of each feed wins for the columns it owns, even when it
carries a null or an older producer time; columns written by every feed take
the last arrival of any feed. ``max_by`` keeps a null value of the winning
row, which ``last(ignorenulls)`` or ``coalesce`` would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partial_update_merge(tagged: DataFrame, key: str, arrival: Column, owned: dict[str, list[str]],
                         shared: list[str], side: str = "_side") -> DataFrame:
    """One row per key: each owned column from its feed's last arrival, shared ones from the last of all.

    ``tagged`` is the union of all feeds with a ``side`` column naming the feed; ``owned`` maps a
    side to the columns it owns. The winners' arrival keys are kept as ``_arrival_<side>`` and
    ``_arrival`` so that later merges can compare against them.
    """
    d = tagged.withColumn("_arr", arrival)
    aggs = []
    for s, cols in owned.items():
        mine = F.col(side) == s
        aggs.append(F.max_by(F.when(mine, F.struct(*cols)), F.when(mine, F.col("_arr"))).alias(f"_own_{s}"))
        aggs.append(F.max(F.when(mine, F.col("_arr"))).alias(f"_arrival_{s}"))
    aggs.append(F.max_by(F.struct(*shared), F.col("_arr")).alias("_shared"))
    aggs.append(F.max("_arr").alias("_arrival"))
    g = d.groupBy(key).agg(*aggs)
    cols = [key]
    for s, owned_cols in owned.items():
        cols += [F.col(f"_own_{s}")[c].alias(c) for c in owned_cols]
    cols += [F.col("_shared")[c].alias(c) for c in shared]
    cols += [f"_arrival_{s}" for s in owned] + ["_arrival"]
    return g.select(*cols)
