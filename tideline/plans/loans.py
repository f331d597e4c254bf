"""Instalment and loan partial-update feeds merged into one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators.merge import partial_update_merge
from tideline.session import new_run_dir
from tideline.sources.keyed import write_keyed
from tideline.sources.tables import read_table

MERGED_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("down_payment", T.DoubleType()),
    T.StructField("order_amt", T.DoubleType()),
    T.StructField("update_time", T.LongType()),
    T.StructField("etl_time", T.LongType()),
])
# Arrival order across the two feeds: broker time, then instalments before loans, then offset.
SIDE_RANK = {"instalment": 0, "loan": 1}


def tag_feeds(instalments: DataFrame, loans: DataFrame) -> DataFrame:
    inst = instalments.select("order_id", "kafka_time", "msg_offset", "down_payment",
                              F.lit(None).cast("double").alias("order_amt"), "update_time",
                              F.lit("instalment").alias("_side"))
    loan = loans.select("order_id", "kafka_time", "msg_offset", F.lit(None).cast("double").alias("down_payment"),
                        "order_amt", "update_time", F.lit("loan").alias("_side"))
    return inst.unionByName(loan)


def arrival_key():
    rank = F.when(F.col("_side") == "instalment", F.lit(0)).otherwise(F.lit(1))
    return F.struct(F.col("kafka_time"), rank.alias("r"), F.col("msg_offset"))


def merge_loans(instalments: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per order: down payment from instalments, amount from loans, update time from the last arrival.

    Keeps the winners' arrival keys in hidden columns for incremental merges.
    """
    return partial_update_merge(tag_feeds(instalments, loans), "order_id", arrival_key(),
                                {"instalment": ["down_payment"], "loan": ["order_amt"]}, ["update_time"])


def loan_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The merged loan table, written by a single writer to a table keyed by order_id."""
    merged = merge_loans(read_table(spark, folder, "instalment_updates"), read_table(spark, folder, "loan_updates"))
    rows = merged.select("order_id", "down_payment", "order_amt", "update_time",
                         F.lit(None).cast("long").alias("etl_time"))
    return write_keyed(spark, rows, new_run_dir(spark, "loan-merge"), ["order_id"])


LOAN_MERGE_SQL = """
WITH u AS (
  SELECT order_id, kafka_time, 0 AS r, msg_offset, down_payment, NULL::DOUBLE AS order_amt, update_time, 'i' AS side
  FROM instalment_updates
  UNION ALL
  SELECT order_id, kafka_time, 1 AS r, msg_offset, NULL::DOUBLE, order_amt, update_time, 'l' FROM loan_updates),
o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY kafka_time DESC, r DESC, msg_offset DESC) AS k,
         row_number() OVER (PARTITION BY order_id, side ORDER BY kafka_time DESC, r DESC, msg_offset DESC) AS ks
  FROM u)
SELECT order_id,
       max(CASE WHEN side = 'i' AND ks = 1 THEN down_payment END) AS down_payment,
       max(CASE WHEN side = 'l' AND ks = 1 THEN order_amt END) AS order_amt,
       max(CASE WHEN k = 1 THEN update_time END) AS update_time,
       NULL::BIGINT AS etl_time
FROM o GROUP BY order_id
"""
