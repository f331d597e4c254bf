"""File sources and sinks: delimited text, plain lines and JSON lines, in batch or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, header: bool = False, sep: str = ",",
             streaming: bool = False, quoted: bool = False) -> DataFrame:
    """Read delimited files by position into ``schema``; never infers types.

    Empty fields read as null and white space is kept. Without ``quoted`` no quoting is
    applied, as plain log producers write none.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.schema(schema)
              .option("header", str(header).lower())
              .option("sep", sep)
              .option("mode", "PERMISSIVE")
              .option("enforceSchema", "true")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    if not quoted:
        reader = reader.option("quote", "\u0000")
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, header: bool = False, sep: str = ",", quoted: bool = False) -> None:
    """Write ``df`` as delimited text; null is written as an empty field, white space is kept."""
    writer = (df.write.mode("errorifexists")
              .option("header", str(header).lower())
              .option("sep", sep)
              .option("nullValue", "")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false"))
    writer = writer.option("emptyValue", '""') if quoted else writer.option("quote", "\u0000").option("emptyValue", "")
    writer.csv(path)


def text_scan(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files as a ``value`` column; a watched folder when ``streaming``."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def json_lines_sink(df: DataFrame, path: str, value: str = "value") -> None:
    """Publish the string column ``value`` as one message per line into a folder."""
    df.select(F.col(value).alias("value")).write.mode("errorifexists").text(path)


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table; with a partition column the read is split into range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def topic_source(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Messages of a Kafka topic as text ``value`` with their offsets (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load()
            .select(F.col("value").cast("string").alias("value"), "topic", "partition", "offset", "timestamp"))


def topic_sink(df: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish the string column ``value`` to a Kafka topic (needs the Kafka connector)."""
    return (df.select(F.col("value").cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
