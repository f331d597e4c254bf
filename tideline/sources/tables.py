"""Declared schemas of the input tables and readers that apply them.

Tables are read with their declared schema, never an inferred one, so that a
column that drifts in type fails loudly instead of changing results. Only
the columns a job names are read; Parquet prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("payee_id", T.LongType()),
    T.StructField("beneficiary_id", T.LongType()),
    T.StructField("payment_amount", T.DecimalType(18, 2)),
    T.StructField("payment_type", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
])

RULE_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

USER_BEHAVIOR = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

PV_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ORDER_FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("population", T.IntegerType()),
])

INSTALMENT_UPDATES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_time", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("down_payment", T.DoubleType()),
    T.StructField("update_time", T.LongType()),
])

LOAN_UPDATES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("kafka_time", T.TimestampType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_amt", T.DoubleType()),
    T.StructField("update_time", T.LongType()),
])

SALES_BINLOG = T.StructType([
    T.StructField("binlog_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
])

PLAYER_SEASONS = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("player", T.StringType()),
    T.StructField("play_num", T.StringType()),
    T.StructField("first_court", T.IntegerType()),
    T.StructField("time", T.DoubleType()),
    T.StructField("assists", T.DoubleType()),
    T.StructField("steals", T.DoubleType()),
    T.StructField("blocks", T.DoubleType()),
    T.StructField("scores", T.DoubleType()),
])

TOP_SCORERS = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("club", T.StringType()),
    T.StructField("total_score", T.IntegerType()),
    T.StructField("total_score_home", T.IntegerType()),
    T.StructField("total_score_visit", T.IntegerType()),
    T.StructField("point_kick", T.IntegerType()),
    T.StructField("list_id", T.LongType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "rule_feed": RULE_FEED,
    "user_behavior": USER_BEHAVIOR,
    "pv_lines": PV_LINES,
    "order_feed": ORDER_FEED,
    "cities": CITIES,
    "instalment_updates": INSTALMENT_UPDATES,
    "loan_updates": LOAN_UPDATES,
    "sales_binlog": SALES_BINLOG,
    "player_seasons": PLAYER_SEASONS,
    "top_scorers": TOP_SCORERS,
    "documents": DOCUMENTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    ``columns`` limits the read schema, so the scan reads only those columns.
    """
    schema = SCHEMAS[name]
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` as a stream of the Parquet files in ``folder`` that carry its name.

    A folder of ordered part files, e.g. ``payments-00001.parquet``, is replayed file by file
    in the order in which the files were written; a single ``payments.parquet`` is one micro-batch. Any of these may
    itself be a folder of part files, as Spark writes it.
    """
    schema = SCHEMAS[name]
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")
