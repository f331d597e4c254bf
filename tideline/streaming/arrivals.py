"""What a feed had reached when each of its rows arrived, whatever the micro-batches.

Spark's own watermark moves between micro-batches, so how a feed is cut would decide which rows are late. Here a
first query notes for every row the largest values seen on the rows before it and writes the rows to keep as
one folder for each micro-batch. A second query reads these folders and keeps its state in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tideline.operators import sequence

#: Rows of the feed whose running values are worked out together by one task.
BLOCK = 65_536


def _published(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> None:
    """Write ``rows`` to ``path`` unless that is done: readers see all of them or none, and a repeated call changes nothing."""
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(of(path)):
        return
    parent, name = path.rsplit("/", 1)
    unfinished = f"{parent}/_{name}-{uuid.uuid4().hex}"
    rows().write.parquet(unfinished)
    if not fs.rename(of(unfinished), of(path)):
        raise OSError(f"could not publish {path}")


def keep_arrivals(feed: DataFrame, out: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame], order: str,
                  marks: dict[str, Column], keep: Callable[[DataFrame, dict[str, int | None]], DataFrame],
                  available_now: bool = True) -> StreamingQuery:
    """Write to ``out``/arrivals what ``keep`` selects from the prepared rows of each micro-batch.

    ``marks`` names whole numbers of a row. ``keep`` gets each as a column holding its largest value on all earlier
    rows by ``order`` (null: none yet), and the largest values up to the end of the micro-batch.
    """
    fields = T.StructType([T.StructField(name, T.LongType()) for name in marks])

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch).persist()
        before = spark.read.schema(fields).parquet(f"{out}/reached/batch={batch_id - 1}").first().asDict() if batch_id else {}
        here = rows.agg(*[F.max(value).cast("long").alias(name) for name, value in marks.items()]).first()
        reached = {name: max((x for x in (before.get(name), here[name]) if x is not None), default=None) for name in marks}
        _published(spark, f"{out}/reached/batch={batch_id}", lambda: spark.createDataFrame([tuple(reached.values())], fields))

        seen = rows
        for name, value in marks.items():
            seen = sequence.running_before(seen, [], [F.col(order)], F.floor(F.col(order) / BLOCK), value, "max", name)
            seen = seen.withColumn(name, F.greatest(name, F.lit(before.get(name)).cast("long")))
        _published(spark, f"{out}/arrivals/batch={batch_id}", lambda: keep(seen, reached))
        rows.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_arrivals(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows kept by :func:`keep_arrivals`, as a stream."""
    return spark.readStream.schema(schema).parquet(f"{out}/arrivals/batch=*")
