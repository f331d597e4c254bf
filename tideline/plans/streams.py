"""Streaming jobs over the tables: each reads its tables as streams, drains them, returns the result table.

The result tables and checkpoints live in a fresh folder under the shared
scratch area; a production deployment passes its own folders to the
functions of :mod:`tideline.streaming.jobs` and keeps them across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans import loans, orders, shop
from tideline.session import new_run_dir
from tideline.sources.keyed import KeyedTable
from tideline.sources.tables import read_table, read_table_stream
from tideline.streaming import chunks, jobs, order_matching, rankings, rules_engine


def user_pv_windows_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "user-pv-stream")
    counts = KeyedTable(spark, f"{run}/table", ["time", "user_id"], shop.pv_window_counts(
        shop.parse_pv_lines(read_table(spark, folder, "pv_lines")).where("ok")).schema)
    q = jobs.user_pv_windows_stream(read_table_stream(spark, folder, "pv_lines"), counts, f"{run}/quarantine",
                                    f"{run}/checkpoint")
    jobs.run_to_end(q)
    return counts.read()


def threshold_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "threshold-stream")
    q = jobs.threshold_alerts_stream(read_table_stream(spark, folder, "payments"), f"{run}/alerts", f"{run}/checkpoint")
    jobs.run_to_end(q)
    return spark.read.schema(jobs._CHUNK_OUT).parquet(f"{run}/alerts")


def keyed_mean_ttl_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each payee's mean of every three amounts; thirty seconds of silence end a partial chunk."""
    run = new_run_dir(spark, "expiring-means")
    jobs.run_to_end(chunks.expiring_means(read_table_stream(spark, folder, "payments"), f"{run}/means", f"{run}/checkpoint"))
    return spark.read.schema(chunks.MEANS).parquet(f"{run}/means")


def threshold_alerts_pooled_stream(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every third large payment in each of four shards of payees."""
    run = new_run_dir(spark, "pooled-alerts")
    jobs.run_to_end(chunks.pooled_alerts(read_table_stream(spark, folder, "payments"), f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.schema(chunks.POOLED).parquet(f"{run}/alerts")


def order_match_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Rows to remove from and to add to the live reconciliation, once events that came too late for it are counted.

    Both results are compared as multisets, so orders without late events cancel out.
    """
    live, full = (rows.where("status != 'pending'") for rows in (order_match_stream(spark, folder), orders.order_match_eager(spark, folder)))
    columns = [F.col(c) for c in full.columns]
    signed = live.withColumn("n", F.lit(-1)).unionByName(full.withColumn("n", F.lit(1)))
    left = signed.groupBy(*full.columns).agg(F.sum("n").alias("n")).where("n != 0")
    return left.select(F.when(F.col("n") < 0, "remove").otherwise("add").alias("action"), *columns,
                       F.explode(F.array_repeat(F.lit(0), F.abs("n").cast("int"))).alias("_")).drop("_")


def split_on_marker_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "runs-stream")
    q = jobs.split_on_marker_stream(read_table_stream(spark, folder, "user_behavior"), f"{run}/runs",
                                    f"{run}/checkpoint")
    jobs.run_to_end(q)
    return spark.read.schema(jobs._RUN_OUT).parquet(f"{run}/runs")


def loan_merge_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "loan-stream")
    table = KeyedTable(spark, f"{run}/table", ["order_id"], jobs.LOAN_TABLE_SCHEMA)
    q = jobs.loan_merge_stream(read_table_stream(spark, folder, "instalment_updates"),
                               read_table_stream(spark, folder, "loan_updates"), table, f"{run}/checkpoint")
    jobs.run_to_end(q)
    return table.read().select(*loans.MERGED_SCHEMA.fieldNames())


def sales_daily_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "sales-stream")
    table = KeyedTable(spark, f"{run}/table", ["customer_name", "created_date"], jobs.REPORT_STATE_SCHEMA)
    q = jobs.sales_daily_report_stream(read_table_stream(spark, folder, "sales_binlog"), table, f"{run}/checkpoint")
    jobs.run_to_end(q)
    return jobs.sales_report(table)


def order_city_detail_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "order-detail-stream")
    table = KeyedTable(spark, f"{run}/table", ["order_id"], jobs.DETAIL_TABLE_SCHEMA)
    q = jobs.order_city_detail_stream(read_table_stream(spark, folder, "order_feed"),
                                      lambda: orders.cities(spark, folder), table, f"{run}/checkpoint")
    jobs.run_to_end(q)
    return table.read().select(*orders.DETAIL_COLUMNS)


def hot_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hot items over the click log read as a stream; windows still open at the end are ranked too."""
    run = new_run_dir(spark, "hot-items-stream")
    rankings.run_ranking(read_table_stream(spark, folder, "user_behavior"), f"{run}/out", f"{run}/checkpoint")
    return rankings.rankings_so_far(spark, f"{run}/out", f"{run}/checkpoint")


def order_match_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty-second reconciliation over the order topics read as a stream; timeouts have outputs of their own."""
    run = new_run_dir(spark, "order-match-stream")
    order_matching.run_matching(read_table_stream(spark, folder, "order_feed"), f"{run}/out", f"{run}/checkpoint")
    return order_matching.matches_so_far(spark, f"{run}/out", f"{run}/checkpoint")


def _rules_engine(spark: SparkSession, folder: str) -> str:
    """Run the live rules engine over both feeds; returns the folder of its outputs."""
    run = new_run_dir(spark, "rules-engine-stream")
    rules_engine.run_engine(read_table_stream(spark, folder, "payments"), read_table_stream(spark, folder, "rule_feed"),
                            f"{run}/out", f"{run}/checkpoint")
    return f"{run}/out"


def rule_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert of the live rules engine."""
    return spark.read.parquet(f"{_rules_engine(spark, folder)}/alerts").drop("batch")


def rule_evaluation_audit_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every evaluation of the live rules engine, with its value and verdict."""
    return spark.read.parquet(f"{_rules_engine(spark, folder)}/audit").drop("batch")


def rule_gauges_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluations, their mean latency and the alert rate of every ten seconds of the payment feed."""
    return rules_engine.gauges_so_far(spark, _rules_engine(spark, folder))


def word_count_stream_over(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Drain a stream of (text, event_time) messages into a keyed word-count table and return it."""
    run = new_run_dir(spark, "word-count-stream")
    schema = spark.createDataFrame([], "window_end timestamp, word string, n long").schema
    table = KeyedTable(spark, f"{run}/table", ["window_end", "word"], schema)
    q = jobs.word_count_stream(messages, table, f"{run}/checkpoint")
    jobs.run_to_end(q)
    return table.read()

