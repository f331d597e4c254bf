"""Most viewed items of every sliding window of the click log, each window ranked once, when it is complete.

A view counts toward a window only while every earlier line is before the window's end. Counts of open windows are kept in
Spark's state; a window leaves it, with all its counts at once, when the log reaches its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators import windows
from tideline.streaming.arrivals import keep_arrivals, read_arrivals

SIZE_SECONDS, SLIDE_SECONDS, TOP = 3600, 300, 3
RANKING = "window_end timestamp, rank long, item_id long, view_count long"


def start_arrivals(behavior: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the views of the log with the latest time on the lines before each."""
    return keep_arrivals(
        behavior, out, f"{checkpoint}/arrivals", lambda batch: batch.select("line_no", "item_id", "behavior", "ts"), "line_no",
        {"reached": F.col("ts")}, lambda rows, _: rows.where("behavior = 'pv'").select("item_id", "ts", "reached"), available_now)


def _ranked(counts: DataFrame) -> DataFrame:
    return windows.top_n(counts, ["window_end"], [F.col("view_count").desc(), F.col("item_id").asc()], TOP).select(
        "window_end", "rank", "item_id", "view_count")


def start_ranking(spark: SparkSession, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rank the views kept by :func:`start_arrivals`; each micro-batch writes the windows that it completes to ``out``/rankings.

    The latest window to hold a view ends at most one window size after it, so less that size it shows how far the log is.
    """
    first = F.floor(F.col("ts") / SLIDE_SECONDS) * SLIDE_SECONDS
    ends = F.transform(F.sequence(F.lit(1), F.lit(SIZE_SECONDS // SLIDE_SECONDS)), lambda k: first + k * SLIDE_SECONDS)
    views = read_arrivals(spark, out, "item_id long, ts long, reached long").select("item_id", "reached", F.explode(ends).alias("end_s"))
    counts = (views.where("reached is null or end_s > reached").select("item_id", F.timestamp_seconds("end_s").alias("window_end"))
              .withWatermark("window_end", f"{SIZE_SECONDS} seconds").groupBy("window_end", "item_id").agg(F.count("*").alias("view_count")))

    def write(complete: DataFrame, batch_id: int) -> None:
        _ranked(complete).write.mode("overwrite").parquet(f"{out}/rankings/batch={batch_id}")

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", f"{checkpoint}/ranking").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def run_ranking(behavior: DataFrame, out: str, checkpoint: str) -> None:
    """Take all that the log holds, then stop; a later call with the same folders goes on from there."""
    start_arrivals(behavior, out, checkpoint).awaitTermination()
    start_ranking(behavior.sparkSession, out, checkpoint).awaitTermination()


def rankings_so_far(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All rankings written, and those of open windows as if the log ended here. The state stays as it is."""
    state = spark.read.format("statestore").load(f"{checkpoint}/ranking")
    still_open = state.select("key.window_end", "key.item_id", F.col("value.count").alias("view_count"))
    return spark.read.schema(RANKING).parquet(f"{out}/rankings/batch=*").unionByName(_ranked(still_open))
