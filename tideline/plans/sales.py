"""Sales order headers kept from their change feed: signed row images, daily report, snapshot, leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import changelog, windows
from tideline.session import new_run_dir
from tideline.sources.keyed import write_keyed
from tideline.sources.tables import read_table

IMAGE_COLUMNS = ["id", "dsp_org_name", "total_amount", "pay_amount", "is_delete", "created_date"]
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
REPORT_SCHEMA = T.StructType([
    T.StructField("customer_name", T.StringType()),
    T.StructField("total_amount", T.DecimalType(16, 2)),
    T.StructField("created_date", T.StringType()),
])


def typed_images(images: DataFrame, *others: str) -> DataFrame:
    """Cast text images: id and is_delete long, amounts decimal(16,2), created_date wall-clock time; ``others`` stay as they are."""
    def dec(c: str):
        return F.when(F.col(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), F.col(c).try_cast("decimal(16,2)"))

    return images.select(
        "binlog_offset", "row_index", "op", F.col("weight").cast("int").alias("weight"),
        F.when(F.col("id").rlike(r"^[+-]?[0-9]+\z"), F.col("id").try_cast("long")).alias("id"),
        "dsp_org_name", dec("total_amount").alias("total_amount"), dec("pay_amount").alias("pay_amount"),
        F.when(F.col("is_delete").rlike(r"^[+-]?[0-9]+\z"), F.col("is_delete").try_cast("long")).alias("is_delete"),
        F.when(F.col("created_date").rlike(DATETIME_TEXT), F.col("created_date").try_cast("timestamp_ntz"))
        .alias("created_date"), *others)


def change_rows(binlog: DataFrame) -> DataFrame:
    return typed_images(changelog.canal_images(binlog, "binlog_offset", "message", IMAGE_COLUMNS))


def sales_changelog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Signed row images of the sales order header change feed."""
    return change_rows(read_table(spark, folder, "sales_binlog"))


def daily_report(rows: DataFrame) -> DataFrame:
    """Paid amount per organisation and day; groups whose rows all went away are absent."""
    keys = [F.col("dsp_org_name").alias("customer_name"),
            F.date_format("created_date", "yyyy-MM-dd").alias("created_date")]
    t = changelog.weighted_totals(rows, keys, "pay_amount", "decimal(16,2)")
    return t.select("customer_name", F.col("total").alias("total_amount"), "created_date")


def sales_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily paid amount per sales organisation, written to a table keyed by (name, date)."""
    report = daily_report(sales_changelog_rows(spark, folder))
    return write_keyed(spark, report, new_run_dir(spark, "sales-report"), ["customer_name", "created_date"])


def sales_order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current header table: the last image of each live id (deleted ids are gone)."""
    rows = sales_changelog_rows(spark, folder).where(F.col("op") != "UPDATE_BEFORE")
    last = rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), F.struct("binlog_offset", "row_index")).alias("_r"))
    live = last.where(F.col("_r.op") != "DELETE")
    return live.select("id", *[F.col("_r")[c].alias(c) for c in IMAGE_COLUMNS if c != "id"])


def sales_order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each order header, with the time span in which it was current.

    The next image of an id closes its version, a delete too; numbering goes on when the id comes back.
    """
    binlog = read_table(spark, folder, "sales_binlog")
    images = changelog.canal_images(binlog, "binlog_offset", "message", [*IMAGE_COLUMNS, "sale_order_status"])
    rows = typed_images(images, "sale_order_status").where("op != 'UPDATE_BEFORE' and id is not null").join(
        binlog.select("binlog_offset", "received_at"), "binlog_offset")
    in_order = Window.partitionBy("id").orderBy("binlog_offset", "row_index")
    spans = rows.select("*", F.lead("received_at").over(in_order).alias("valid_to"),
                        F.coalesce(F.lead("op").over(in_order) == "DELETE", F.lit(False)).alias("deleted"))
    opened = F.count(F.when(F.col("op") != "DELETE", 1)).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.withColumn("version", opened).where("op != 'DELETE'").select(
        "id", "version", F.col("received_at").alias("valid_from"), "valid_to", "deleted", "dsp_org_name", "sale_order_status",
        "total_amount", "pay_amount", "is_delete", "created_date")


def sales_org_leaderboard(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The three organisations with the highest paid amount on each day."""
    report = daily_report(sales_changelog_rows(spark, folder))
    valid = report.where(F.col("total_amount").isNotNull() & F.col("created_date").isNotNull())
    ranked = windows.top_n(valid, ["created_date"], [F.col("total_amount").desc(), F.col("customer_name").asc_nulls_last()], n)
    return ranked.select("created_date", "rank", "customer_name", "total_amount")


_IMAGES_SQL = """
WITH m AS (
  SELECT binlog_offset, message::JSON AS j FROM sales_binlog WHERE json_valid(message)),
f AS (
  SELECT binlog_offset, j->>'$.type' AS type, coalesce(CAST(j->'$.isDdl' AS BOOLEAN), false) AS ddl,
         j->'$.data' AS data, j->'$.old' AS old
  FROM m),
e AS (
  SELECT binlog_offset, type, old, unnest(range(json_array_length(data)::BIGINT)) AS i, data
  FROM f WHERE NOT ddl AND type IN ('INSERT', 'UPDATE', 'DELETE') AND json_array_length(data) > 0),
r AS (
  SELECT binlog_offset, CAST(i AS INTEGER) AS row_index, type, json_extract(data, i::INTEGER) AS d,
         CASE WHEN type = 'UPDATE' THEN json_extract(old, i::INTEGER) END AS o
  FROM e),
img AS (
  SELECT binlog_offset, row_index, CASE WHEN type = 'UPDATE' THEN 'UPDATE_AFTER' ELSE type END AS op,
         CASE WHEN type = 'DELETE' THEN -1 ELSE 1 END AS weight,
         d->>'$.id' AS id, d->>'$.dsp_org_name' AS dsp_org_name, d->>'$.pay_amount' AS pay_amount,
         d->>'$.created_date' AS created_date
  FROM r
  UNION ALL
  SELECT binlog_offset, row_index, 'UPDATE_BEFORE', -1,
         CASE WHEN json_exists(o, '$.id') THEN o->>'$.id' ELSE d->>'$.id' END,
         CASE WHEN json_exists(o, '$.dsp_org_name') THEN o->>'$.dsp_org_name' ELSE d->>'$.dsp_org_name' END,
         CASE WHEN json_exists(o, '$.pay_amount') THEN o->>'$.pay_amount' ELSE d->>'$.pay_amount' END,
         CASE WHEN json_exists(o, '$.created_date') THEN o->>'$.created_date' ELSE d->>'$.created_date' END
  FROM r WHERE type = 'UPDATE'),
t AS (
  SELECT *, TRY_CAST(pay_amount AS DECIMAL(16,2)) AS amt,
         strftime(TRY_STRPTIME(created_date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS day
  FROM img)
"""

SALES_DAILY_REPORT_SQL = _IMAGES_SQL + """
SELECT dsp_org_name AS customer_name,
       CASE WHEN sum(CASE WHEN amt IS NOT NULL THEN weight END) <> 0
            THEN CAST(sum(CASE WHEN amt IS NOT NULL THEN weight * amt END) AS DECIMAL(16,2)) END AS total_amount,
       day AS created_date
FROM t GROUP BY dsp_org_name, day HAVING sum(weight) <> 0
"""

SALES_ORG_LEADERBOARD_SQL = _IMAGES_SQL + """,
report AS (
  SELECT dsp_org_name AS customer_name,
         CASE WHEN sum(CASE WHEN amt IS NOT NULL THEN weight END) <> 0
              THEN CAST(sum(CASE WHEN amt IS NOT NULL THEN weight * amt END) AS DECIMAL(16,2)) END AS total_amount,
         day AS created_date
  FROM t GROUP BY dsp_org_name, day HAVING sum(weight) <> 0)
SELECT created_date,
       row_number() OVER (PARTITION BY created_date ORDER BY total_amount DESC, customer_name ASC NULLS LAST) AS rank,
       customer_name, total_amount
FROM report WHERE total_amount IS NOT NULL AND created_date IS NOT NULL
QUALIFY rank <= 3
"""
