"""One-to-one reconciliation of two event streams per key, with a timeout.

Per key, events in time order pass a slot that holds at most one waiting
event. An event times out a waiting one older than the timeout, matches a
waiting event of the other side, or supersedes one of its own side.

In batch this needs no state machine: link each event to the one before it
when the sides differ and the gap is within the timeout. In every chain of
links, the 2nd, 4th, ... events match the one before them; the 1st, 3rd, ...
find nothing waiting (``pending``). An unmatched event is superseded if the
next event is of its side within the timeout, and times out otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_U = Window.unboundedPreceding


def reconcile(events: DataFrame, key: str, side: str, ts: str, tie: str, sides: tuple[str, str],
              timeout_ms: int, pending: bool = False) -> DataFrame:
    """Rows ``key, status, {a}_{tie}, {b}_{tie}, {a}_time, {b}_time`` for sides (a, b).

    ``status`` is ``matched``, ``{side}_timeout``, ``superseded`` and, with ``pending``,
    ``pending`` for each event that finds no other-side event waiting.
    """
    a, b = sides
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(tie))
    t_ms = F.unix_millis(F.col(ts))
    d = (events.select(key, side, ts, tie)
         .withColumn("_rn", F.row_number().over(w))
         .withColumn("_prev_side", F.lag(side).over(w))
         .withColumn("_prev_ts", F.lag(ts).over(w))
         .withColumn("_prev_tie", F.lag(tie).over(w))
         .withColumn("_next_side", F.lead(side).over(w))
         .withColumn("_next_ts", F.lead(ts).over(w)))
    link = ((F.col("_prev_side").isNotNull()) & (F.col("_prev_side") != F.col(side))
            & (t_ms - F.unix_millis("_prev_ts") <= timeout_ms))
    d = d.withColumn("_link", F.coalesce(link, F.lit(False)))
    d = d.withColumn("_chain", F.max(F.when(~F.col("_link"), F.col("_rn"))).over(w.rowsBetween(_U, 0)))
    d = d.withColumn("_odd", ((F.col("_rn") - F.col("_chain")) % 2) == 0)
    next_links = (F.col("_next_side").isNotNull() & (F.col("_next_side") != F.col(side))
                  & (F.unix_millis("_next_ts") - t_ms <= timeout_ms))
    superseded = (F.col("_next_side") == F.col(side)) & (F.unix_millis("_next_ts") - t_ms <= timeout_ms)
    d = d.withColumn("_next_links", F.coalesce(next_links, F.lit(False)))

    def own(col_side: str, value: str):
        return F.when(F.col(side) == col_side, F.col(value))

    def other(col_side: str, value: str):
        return F.when(F.col(side) != col_side, F.col(value))

    matched = d.where(~F.col("_odd")).select(
        key, F.lit("matched").alias("status"),
        F.coalesce(own(a, tie), other(a, "_prev_tie")).alias(f"{a}_{tie}"),
        F.coalesce(own(b, tie), other(b, "_prev_tie")).alias(f"{b}_{tie}"),
        F.coalesce(own(a, ts), other(a, "_prev_ts")).alias(f"{a}_time"),
        F.coalesce(own(b, ts), other(b, "_prev_ts")).alias(f"{b}_time"))
    single_cols = [own(a, tie).alias(f"{a}_{tie}"), own(b, tie).alias(f"{b}_{tie}"),
                   own(a, ts).alias(f"{a}_time"), own(b, ts).alias(f"{b}_time")]
    left = d.where(F.col("_odd") & ~F.col("_next_links")).select(
        key, F.when(F.coalesce(superseded, F.lit(False)), F.lit("superseded"))
        .otherwise(F.concat(F.col(side), F.lit("_timeout"))).alias("status"), *single_cols)
    out = matched.unionByName(left)
    if pending:
        out = out.unionByName(d.where(F.col("_odd")).select(key, F.lit("pending").alias("status"), *single_cols))
    return out
