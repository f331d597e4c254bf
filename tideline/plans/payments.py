"""Payment-feed jobs: sequence operators per payee, disorder and redelivery checks, exports and labels.

Arrival order is (ingestion_time, transaction_id). Running values per payee are
computed in hourly buckets of arrival time so that the payee holding a large
share of all payments is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import times
from tideline.functions.parse import as_decimal, is_integer_text
from tideline.functions.text import split_fields
from tideline.operators import sequence, windows
from tideline.session import new_run_dir
from tideline.sources import files
from tideline.sources.tables import PAYMENTS, read_table



def arrival() -> list[Column]:
    """Arrival order of the payment feed."""
    return [F.col("ingestion_time"), F.col("transaction_id")]


def arrival_total() -> list[Column]:
    """Arrival order with tie-breakers, so numbering is deterministic even for exact copies."""
    return [*arrival(), F.col("event_time"), F.col("payment_amount"), F.col("beneficiary_id"),
            F.col("payment_type")]

HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000


def arrival_hour(col: str = "ingestion_time") -> Column:
    return F.floor(F.unix_micros(F.col(col)) / HOUR_US)


def arrival_minute(col: str = "ingestion_time") -> Column:
    return F.floor(F.unix_micros(F.col(col)) / MINUTE_US)


def payments(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "payments", columns)


def cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


# -- count windows ------------------------------------------------------------------------------

def chunk_means(values: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: Column,
                n: int = 3) -> DataFrame:
    """Integer mean of every ``n`` consecutive values per key; full chunks only."""
    d = sequence.number_rows(values.withColumn("_v", value), keys, order, bucket, "_rn")
    d = d.withColumn("chunk", sequence.chunk_of(F.col("_rn"), n))
    g = d.groupBy(*keys, "chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
    return (g.where(F.col("_n") == n)
            .select(*keys, "chunk", F.expr(f"_s div {n}").cast("long").alias("avg_cents")))


def keyed_mean_of_three(spark: SparkSession, folder: str) -> DataFrame:
    """Per payee, the integer mean (in cents) of every three payments in arrival order."""
    df = payments(spark, folder).where(F.col("payment_amount").isNotNull())
    return chunk_means(df, ["payee_id"], arrival_total(), arrival_hour(), cents(F.col("payment_amount")))


def chunk_means_ttl(values: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: Column,
                    clock: str, ttl_us: int, n: int = 3) -> DataFrame:
    """As :func:`chunk_means`, but a partly filled chunk is dropped when the key is silent for ``ttl_us``."""
    d = sequence.number_rows(values.withColumn("_v", value), keys, order, bucket, "_rn")
    d = sequence.running_before(d, keys, [F.col("_rn")], bucket, F.unix_micros(F.col(clock)), "max", "_prev_us")
    d = d.withColumn("_start", F.col("_prev_us").isNull() | (F.unix_micros(F.col(clock)) - F.col("_prev_us") >= ttl_us))
    d = sequence.running_before(d, keys, [F.col("_rn")], bucket, F.when(F.col("_start"), F.col("_rn")), "max",
                                "_start_before")
    d = d.withColumn("_seg", F.when(F.col("_start"), F.col("_rn")).otherwise(F.col("_start_before")))
    d = d.withColumn("_c", F.floor((F.col("_rn") - F.col("_seg")) / n))
    g = (d.groupBy(*keys, "_seg", "_c").agg(F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_s"))
         .where(F.col("_n") == n))
    numbered = sequence.number_rows(g, keys, [F.col("_seg"), F.col("_c")], F.floor(F.col("_seg") / 65536), "_k")
    return numbered.select(*keys, (F.col("_k") - 1).alias("chunk"),
                           F.expr(f"_s div {n}").cast("long").alias("avg_cents"))


def keyed_mean_ttl(spark: SparkSession, folder: str, ttl_seconds: int = 30) -> DataFrame:
    """Mean of every three amounts per payee; a partial chunk expires after 30 s of silence."""
    df = payments(spark, folder).where(F.col("payment_amount").isNotNull())
    return chunk_means_ttl(df, ["payee_id"], arrival_total(), arrival_hour(), cents(F.col("payment_amount")),
                           "ingestion_time", ttl_seconds * 1_000_000)


def chunk_lists(rows: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                listed: dict[str, Column], n: int = 3) -> DataFrame:
    """Consecutive non-overlapping chunks of ``n`` rows per key, listing ``listed`` columns in order."""
    d = sequence.number_rows(rows, keys, order, bucket, "_rn")
    d = d.withColumn("chunk", sequence.chunk_of(F.col("_rn"), n))
    packed = F.struct(F.col("_rn").alias("_o"), *[c.alias(k) for k, c in listed.items()])
    g = (d.groupBy(*keys, "chunk").agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(packed)).alias("_l"))
         .where(F.col("_n") == n))
    return g.select(*keys, "chunk", *[F.col("_l")[k].alias(k) for k in listed])


def threshold_alerts(spark: SparkSession, folder: str, threshold: str = "100.00", n: int = 3) -> DataFrame:
    """Per payee, every third payment of at least the threshold raises an alert listing the three."""
    df = payments(spark, folder).where(F.col("payment_amount") >= F.lit(threshold).cast("decimal(18,2)"))
    return chunk_lists(df, ["payee_id"], arrival_total(), arrival_hour(),
                       {"amounts": F.col("payment_amount"), "transaction_ids": F.col("transaction_id")}, n)


def threshold_alerts_pooled(spark: SparkSession, folder: str, shards: int = 4, threshold: str = "100.00",
                            n: int = 3) -> DataFrame:
    """Threshold alerts pooled across payees within each shard (payee_id mod shards)."""
    df = (payments(spark, folder).where(F.col("payment_amount") >= F.lit(threshold).cast("decimal(18,2)"))
          .withColumn("shard", F.pmod(F.col("payee_id"), F.lit(shards)).cast("long")))
    return chunk_lists(df, ["shard"], [*arrival_total(), F.col("payee_id")], arrival_minute(),
                       {"payee_ids": F.col("payee_id"), "amounts": F.col("payment_amount"),
                        "transaction_ids": F.col("transaction_id")}, n)


# -- disorder and redelivery ---------------------------------------------------------------------

def late_payments(spark: SparkSession, folder: str, delay_ms: int = 500) -> DataFrame:
    """Payments behind the bounded-disorder watermark at their arrival, and by how much."""
    df = payments(spark, folder, ["transaction_id", "ingestion_time", "event_time"])
    seen = sequence.running_before(df, [], arrival(), arrival_minute(), F.unix_micros("event_time"), "max",
                                   "_max_us", peers=["ingestion_time", "transaction_id"])
    wm_us = F.col("_max_us") - F.lit(delay_ms * 1000)
    late = seen.where(F.unix_micros("event_time") < wm_us)
    return late.select("transaction_id", "ingestion_time", "event_time",
                       F.timestamp_micros(wm_us).alias("watermark"),
                       F.floor((wm_us - F.unix_micros("event_time")) / 1000).cast("long").alias("lateness_ms"))


def payment_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered more than once, with counts, arrival span and whether copies differ."""
    df = payments(spark, folder)
    rest = [c for c in df.columns if c not in ("transaction_id", "ingestion_time")]
    g = df.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.size(F.collect_set(F.struct(*[c for c in df.columns if c != "transaction_id"]))).cast("long")
        .alias("distinct_rows"),
        F.min("ingestion_time").alias("first_ingestion"),
        F.max("ingestion_time").alias("last_ingestion"),
        (F.size(F.collect_set(F.struct(*rest))) > 1).alias("conflicting"),
    )
    return g.where(F.col("deliveries") > 1)


def recent_payment_history(spark: SparkSession, folder: str, span_hours: int = 24) -> DataFrame:
    """Distinct payments of each payee within the span before its latest event second."""
    df = payments(spark, folder)
    latest = df.groupBy("payee_id").agg(F.date_trunc("second", F.max("event_time")).alias("_m"))
    kept = (df.join(latest, "payee_id")
            .where(F.col("event_time") >= F.col("_m") - F.expr(f"INTERVAL {span_hours} HOURS")))
    return kept.select(*PAYMENTS.fieldNames()).distinct()


def payment_window_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean payment amount per ten-second tumbling window of event time, over all payees."""
    df = payments(spark, folder, ["event_time", "payment_amount"])
    out = windows.window_agg(df, "event_time", [], "10 seconds", [
        F.sum("payment_amount").alias("_s"), F.count("payment_amount").alias("_c"),
        F.count(F.lit(1)).alias("n_rows")])
    return out.select("window_start", "window_end",
                      (F.col("_s").cast("double") / F.col("_c")).alias("avg_amount"), "n_rows")


# -- stamps, exports and labels ------------------------------------------------------------------

def stamp_ingestion(df: DataFrame, column: str = "ingestion_time") -> DataFrame:
    """Replace ``column`` with the processing time; one value per batch or micro-batch."""
    return df.withColumn(column, F.current_timestamp())


def payment_ingestion_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return stamp_ingestion(payments(spark, folder))


def payment_messages(df: DataFrame) -> DataFrame:
    """Compact JSON messages in the feed's field names; null fields are left out."""
    body = F.struct(
        F.col("transaction_id").alias("transactionId"),
        F.unix_millis("event_time").alias("eventTime"),
        F.col("payee_id").alias("payeeId"),
        F.col("beneficiary_id").alias("beneficiaryId"),
        F.col("payment_amount").alias("paymentAmount"),
        F.col("payment_type").alias("paymentType"),
        F.unix_millis("ingestion_time").alias("ingestionTimestamp"),
    )
    return df.select("transaction_id", F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))


def payment_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish payments as JSON lines into a fresh folder and return the published messages."""
    messages = payment_messages(payments(spark, folder))
    target = new_run_dir(spark, "payment-json")
    files.json_lines_sink(messages, target)
    published = files.text_scan(spark, target)
    return published.select(F.get_json_object("value", "$.transactionId").cast("long").alias("transaction_id"),
                            "value")


def calendar_labels(df: DataFrame, ts: str, zone: str) -> DataFrame:
    """Add zone-local labels of ``ts`` in the seven house formats, and ``ts`` cut to seconds."""
    wall = times.wall_clock(F.col(ts), zone)
    labels = [F.date_format(wall, fmt).alias(name) for name, fmt in times.HOUSE_FORMATS.items()]
    return df.select("*", *labels, F.date_trunc("second", F.col(ts)).alias("event_second"))


def payment_calendar_labels(spark: SparkSession, folder: str, zone: str = "Asia/Shanghai") -> DataFrame:
    df = payments(spark, folder, ["transaction_id", "ingestion_time", "event_time"])
    return calendar_labels(df, "event_time", zone).drop("event_time")


def payment_day_bounds(spark: SparkSession, folder: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Start (00:00:00) and end (23:59:59) of each payment's local day, as instants."""
    df = payments(spark, folder, ["transaction_id", "event_time"])
    start, end = times.day_bounds(F.col("event_time"), zone)
    return df.select("transaction_id", "event_time", start.alias("day_start"), end.alias("day_end"))


def parse_transaction_lines(lines: DataFrame, line: str = "value") -> DataFrame:
    """Type seven-field transaction lines ``id,eventTime,payee,beneficiary,type,amount,ingestionMillis``.

    The event time is UTC ``yyyy-MM-dd HH:mm:ss``; a type other than CSH or CRD becomes null and
    empty numeric fields become null. Lines that do not parse keep ``ok`` false and null fields.
    """
    f = split_fields(F.col(line), ",")
    d = lines.select(f.alias("_f"))

    def fld(i: int) -> Column:
        return F.get(F.col("_f"), i)

    def num(i: int, ok_when_empty: bool = True) -> tuple[Column, Column]:
        c = fld(i)
        value = F.when(is_integer_text(c), c.try_cast("long"))
        return value, (c == "") | value.isNotNull()

    tid, tid_ok = num(0)
    payee, payee_ok = num(2)
    ben, ben_ok = num(3)
    ing, ing_ok = num(6)
    et_txt = fld(1)
    et = F.when(et_txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                times.instant_of(et_txt.try_cast("timestamp_ntz"), "UTC"))
    amt_txt = fld(5)
    amt = as_decimal(amt_txt, 18, 2)
    ok = (F.coalesce(F.size("_f") == 7, F.lit(False)) & tid_ok & payee_ok & ben_ok & ing_ok
          & ((et_txt == "") | et.isNotNull()) & ((amt_txt == "") | amt.isNotNull()))
    d = d.withColumn("ok", F.coalesce(ok, F.lit(False)))

    def typed(c: Column) -> Column:
        return F.when(F.col("ok"), c)

    ptype = F.when(fld(4).isin("CSH", "CRD"), fld(4))
    return d.select(typed(tid).alias("transaction_id"), typed(et).alias("event_time"),
                    typed(payee).alias("payee_id"), typed(ben).alias("beneficiary_id"),
                    typed(ptype).alias("payment_type"), typed(amt).alias("payment_amount"),
                    typed(F.timestamp_millis(ing)).alias("ingestion_time"), "ok")


KEYED_MEAN_OF_THREE_SQL = """
WITH v AS (
  SELECT payee_id, CAST(payment_amount * 100 AS BIGINT) AS c,
         row_number() OVER (PARTITION BY payee_id ORDER BY ingestion_time, transaction_id) - 1 AS i
  FROM payments WHERE payment_amount IS NOT NULL)
SELECT payee_id, i // 3 AS chunk, CAST(trunc(sum(c) / 3) AS BIGINT) AS avg_cents
FROM v GROUP BY 1, 2 HAVING count(*) = 3
"""

KEYED_MEAN_TTL_SQL = """
WITH v AS (
  SELECT payee_id, ingestion_time, transaction_id, CAST(payment_amount * 100 AS BIGINT) AS c,
         row_number() OVER w AS rn,
         lag(ingestion_time) OVER w AS prev
  FROM payments WHERE payment_amount IS NOT NULL
  WINDOW w AS (PARTITION BY payee_id ORDER BY ingestion_time, transaction_id)),
s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR epoch_us(ingestion_time) - epoch_us(prev) >= 30000000 THEN rn END)
            OVER (PARTITION BY payee_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM v),
g AS (
  SELECT payee_id, seg, (rn - seg) // 3 AS c3, sum(c) AS total FROM s GROUP BY 1, 2, 3 HAVING count(*) = 3)
SELECT payee_id, row_number() OVER (PARTITION BY payee_id ORDER BY seg, c3) - 1 AS chunk,
       CAST(trunc(total / 3) AS BIGINT) AS avg_cents
FROM g
"""

LATE_PAYMENTS_SQL = """
WITH k AS (
  SELECT ingestion_time, transaction_id, max(event_time) AS m FROM payments GROUP BY 1, 2),
r AS (
  SELECT ingestion_time, transaction_id,
         max(m) OVER (ORDER BY ingestion_time, transaction_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM k),
j AS (
  SELECT p.transaction_id, p.ingestion_time, p.event_time,
         r.before_max - INTERVAL 500 MILLISECOND AS watermark
  FROM payments p JOIN r USING (ingestion_time, transaction_id))
SELECT transaction_id, ingestion_time, event_time, watermark,
       CAST(floor((epoch_us(watermark) - epoch_us(event_time)) / 1000) AS BIGINT) AS lateness_ms
FROM j WHERE event_time < watermark
"""

PAYMENT_REDELIVERIES_SQL = """
SELECT transaction_id, count(*) AS deliveries,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payments q WHERE q.transaction_id = p.transaction_id)) AS distinct_rows,
       min(ingestion_time) AS first_ingestion, max(ingestion_time) AS last_ingestion,
       (SELECT count(*) FROM (SELECT DISTINCT event_time, payee_id, beneficiary_id, payment_amount, payment_type
                              FROM payments q WHERE q.transaction_id = p.transaction_id)) > 1 AS conflicting
FROM payments p GROUP BY transaction_id HAVING count(*) > 1
"""

RECENT_PAYMENT_HISTORY_SQL = """
WITH m AS (SELECT payee_id, date_trunc('second', max(event_time)) AS m FROM payments GROUP BY 1)
SELECT DISTINCT p.* FROM payments p JOIN m USING (payee_id) WHERE p.event_time >= m.m - INTERVAL 24 HOUR
"""

PAYMENT_WINDOW_AVG_SQL = """
SELECT to_timestamp((epoch_us(event_time) // 10000000) * 10) AS window_start,
       to_timestamp((epoch_us(event_time) // 10000000) * 10 + 10) AS window_end,
       CAST(sum(payment_amount) AS DOUBLE) / count(payment_amount) AS avg_amount,
       count(*) AS n_rows
FROM payments GROUP BY 1, 2
"""

THRESHOLD_ALERTS_SQL = """
WITH v AS (
  SELECT payee_id, payment_amount, transaction_id,
         row_number() OVER (PARTITION BY payee_id ORDER BY ingestion_time, transaction_id) - 1 AS i
  FROM payments WHERE payment_amount >= 100.00)
SELECT payee_id, i // 3 AS chunk, list(payment_amount ORDER BY i) AS amounts,
       list(transaction_id ORDER BY i) AS transaction_ids
FROM v GROUP BY 1, 2 HAVING count(*) = 3
"""

THRESHOLD_ALERTS_POOLED_SQL = """
WITH v AS (
  SELECT payee_id % 4 AS shard, payee_id, payment_amount, transaction_id,
         row_number() OVER (PARTITION BY payee_id % 4 ORDER BY ingestion_time, transaction_id) - 1 AS i
  FROM payments WHERE payment_amount >= 100.00)
SELECT shard, i // 3 AS chunk, list(payee_id ORDER BY i) AS payee_ids, list(payment_amount ORDER BY i) AS amounts,
       list(transaction_id ORDER BY i) AS transaction_ids
FROM v GROUP BY 1, 2 HAVING count(*) = 3
"""

PAYMENT_DAY_BOUNDS_SQL = """
SELECT transaction_id, event_time,
       timezone('Asia/Shanghai', date_trunc('day', timezone('Asia/Shanghai', event_time))) AS day_start,
       timezone('Asia/Shanghai', date_trunc('day', timezone('Asia/Shanghai', event_time)) + INTERVAL 86399 SECOND) AS day_end
FROM payments
"""

PAYMENT_CALENDAR_LABELS_SQL = """
SELECT transaction_id, ingestion_time,
       strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d') AS d,
       strftime(timezone('Asia/Shanghai', event_time), '%Y%m%d') AS d_compact,
       strftime(timezone('Asia/Shanghai', event_time), '%Y%m%d%H%M%S') AS ts_compact,
       strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M:%S') AS ts,
       strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M:%S') || '.0' AS ts_0,
       strftime(timezone('Asia/Shanghai', event_time), '%Y-%m-%d %H:%M') AS minute,
       strftime(timezone('Asia/Shanghai', event_time), '%Y/%m/%d %H:%M:%S') AS slashed,
       date_trunc('second', event_time) AS event_second
FROM payments
"""
