"""Streaming jobs. Each returns a started query; ``run_to_end`` drains all available input.

Keyed results go to a :class:`~tideline.sources.keyed.KeyedTable` through
``foreachBatch``: a micro-batch commits under its batch id, so a replayed batch
changes nothing, and the checkpoint lets a stopped job resume where it was.
Order-sensitive state (chunks, runs) lives in ``applyInPandasWithState``; each
micro-batch's rows of a key are sorted by the feed's arrival order first.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tideline.operators import changelog
from tideline.plans import loans, orders, sales, shop, texts
from tideline.sources.keyed import KeyedTable
from tideline.streaming import chunks


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then surface any error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str,
           available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# -- keyed counts --------------------------------------------------------------------------------

def word_count_stream(messages: DataFrame, table: KeyedTable, checkpoint: str, text: str = "text",
                      ts: str = "event_time", available_now: bool = True) -> StreamingQuery:
    """Windowed word counts upserted into ``table`` keyed by (window_end, word).

    Each micro-batch is counted by itself and added to what the table holds for its words, so the table is the only state
    and no row is dropped as late.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = texts.word_counts(batch, text, ts)
        if table.last_batch() is not None:
            known = table.read().join(counts.select("window_end", "word"), ["window_end", "word"], "left_semi")
            counts = counts.unionByName(known).groupBy("window_end", "word").agg(F.sum("n").alias("n"))
        table.merge(batch_id, upserts=counts)

    return _start(messages, checkpoint, sink, "append", available_now)


def user_pv_windows_stream(lines: DataFrame, table: KeyedTable, quarantine: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Page views per user per ten seconds from raw lines; malformed lines are written to ``quarantine``.

    No row is dropped as late, so window state is kept for the life of the query.
    """
    parsed = shop.parse_pv_lines(lines, with_line=True)
    counts = shop.pv_window_counts(parsed.where("ok"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, upserts=batch)

    bad = (parsed.where(~F.col("ok")).select("line_no", "line", "reason").writeStream.format("parquet")
           .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine"))
    bad = bad.trigger(availableNow=True) if available_now else bad.trigger(processingTime="10 seconds")
    bad_query = bad.start()
    main = _start(counts, f"{checkpoint}/counts", sink, "update", available_now)
    if available_now:
        run_to_end(bad_query)
    return main


# -- keyed state in arrival order ------------------------------------------------------------------

_CHUNK_OUT = T.StructType([
    T.StructField("payee_id", T.LongType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("amounts", T.ArrayType(T.DecimalType(18, 2))),
    T.StructField("transaction_ids", T.ArrayType(T.LongType())),
])


def threshold_alerts_stream(payments: DataFrame, out_path: str, checkpoint: str, threshold: str = "100.00",
                            n: int = 3, available_now: bool = True) -> StreamingQuery:
    """Per payee, every ``n``-th payment of at least ``threshold`` alerts; partial chunks stay in state."""
    return chunks.payee_alerts(payments, out_path, checkpoint, threshold, n, available_now)


_RUN_STATE = T.StructType([
    T.StructField("segment", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_RUN_OUT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("segment", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("text", T.StringType()),
])


def _runs_state_fn(marker: str):
    def fn(key, frames, state):
        pdf = pd.concat(list(frames), ignore_index=True).sort_values("line_no", kind="stable")
        segment, items = (state.get[0], list(state.get[1])) if state.exists else (0, [])
        out = []
        for behavior, item in zip(pdf["behavior"].tolist(), pdf["item_id"].tolist()):
            if behavior == marker:
                if items:
                    out.append((key[0], segment, len(items), "".join(f"{x} " for x in items)))
                    segment += 1
                items = []
            else:
                items.append("null" if item is None or pd.isna(item) else str(int(item)))
        state.update((segment, items))
        if out:
            yield pd.DataFrame(out, columns=["user_id", "segment", "n", "text"])

    return fn


def split_on_marker_stream(behavior: DataFrame, out_path: str, checkpoint: str, marker: str = "buy",
                           available_now: bool = True) -> StreamingQuery:
    """Each user's run of non-purchase lines, emitted when the closing purchase arrives."""
    rows = behavior.select("user_id", "line_no", "item_id", "behavior")
    runs = rows.groupBy("user_id").applyInPandasWithState(
        _runs_state_fn(marker), _RUN_OUT, _RUN_STATE, "append", GroupStateTimeout.NoTimeout)
    w = (runs.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


# -- merges into keyed tables ------------------------------------------------------------------------

LOAN_TABLE_SCHEMA = T.StructType(list(loans.MERGED_SCHEMA.fields) + [
    T.StructField("_arrival_instalment", T.StructType([T.StructField("kafka_time", T.TimestampType()),
                                                        T.StructField("r", T.IntegerType()),
                                                        T.StructField("msg_offset", T.LongType())])),
    T.StructField("_arrival_loan", T.StructType([T.StructField("kafka_time", T.TimestampType()),
                                                  T.StructField("r", T.IntegerType()),
                                                  T.StructField("msg_offset", T.LongType())])),
    T.StructField("_arrival", T.StructType([T.StructField("kafka_time", T.TimestampType()),
                                             T.StructField("r", T.IntegerType()),
                                             T.StructField("msg_offset", T.LongType())])),
])


def loan_merge_stream(instalments: DataFrame, loan_updates: DataFrame, table: KeyedTable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the merged loan table current from both feeds, one writer for both.

    Each micro-batch is merged with the stored rows by arrival key, so the result does not
    depend on how the two feeds are cut into micro-batches.
    """
    tagged = loans.tag_feeds(instalments, loan_updates)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_rows = loans.partial_update_merge(batch, "order_id", loans.arrival_key(),
                                                {"instalment": ["down_payment"], "loan": ["order_amt"]},
                                                ["update_time"])
        stored = table.read().join(batch_rows.select("order_id"), "order_id", "left_semi")
        both = batch_rows.select(*[c for c in LOAN_TABLE_SCHEMA.fieldNames() if c != "etl_time"])
        merged = _merge_loan_rows(stored.drop("etl_time").unionByName(both))
        table.merge(batch_id, upserts=merged.withColumn("etl_time", F.lit(None).cast("long"))
                    .select(*LOAN_TABLE_SCHEMA.fieldNames()))
        del spark

    return _start(tagged, checkpoint, sink, "append", available_now)


def _merge_loan_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.max_by("down_payment", "_arrival_instalment").alias("down_payment"),
        F.max_by("order_amt", "_arrival_loan").alias("order_amt"),
        F.max_by("update_time", "_arrival").alias("update_time"),
        F.max("_arrival_instalment").alias("_arrival_instalment"),
        F.max("_arrival_loan").alias("_arrival_loan"),
        F.max("_arrival").alias("_arrival"))


REPORT_STATE_SCHEMA = T.StructType([
    T.StructField("customer_name", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("_sum", T.DecimalType(38, 2)),
    T.StructField("_valued", T.LongType()),
    T.StructField("total_amount", T.DecimalType(16, 2)),
])


def sales_daily_report_stream(binlog: DataFrame, table: KeyedTable, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the daily organisation report current from the change feed; totals, not deltas, are stored.

    A group leaves the table once its row count and its total are both back at 0. Until then a
    group without rows stays, since a later change may count on its total; :func:`sales_report`
    leaves it out.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = sales.change_rows(batch)
        keys = [F.col("dsp_org_name").alias("customer_name"),
                F.date_format("created_date", "yyyy-MM-dd").alias("created_date")]
        delta = rows.groupBy(*keys).agg(
            F.sum("weight").cast("long").alias("n"),
            F.sum(F.when(F.col("pay_amount").isNotNull(), F.col("weight") * F.col("pay_amount"))).cast("decimal(38,2)").alias("_sum"),
            F.sum(F.when(F.col("pay_amount").isNotNull(), F.col("weight"))).cast("long").alias("_valued"))
        key_cols = ["customer_name", "created_date"]
        cond = None
        stored = table.read()
        for k in key_cols:
            e = stored[k].eqNullSafe(delta[k])
            cond = e if cond is None else cond & e
        touched = stored.join(delta.select(*key_cols), cond, "left_semi").select(*key_cols, "n", "_sum", "_valued")
        both = touched.unionByName(delta)
        summed = both.groupBy(*key_cols).agg(F.sum("n").alias("n"), F.sum("_sum").cast("decimal(38,2)").alias("_sum"),
                                             F.sum("_valued").alias("_valued")).persist()
        over = (F.col("n") == 0) & (F.coalesce("_valued", F.lit(0)) == 0) & (F.coalesce("_sum", F.lit(0)) == 0)
        live = summed.where(~over).withColumn(
            "total_amount", F.when(F.col("_valued") != 0, F.col("_sum").try_cast("decimal(16,2)")))
        gone = summed.where(over).select(*key_cols)
        table.merge(batch_id, upserts=live.select(*REPORT_STATE_SCHEMA.fieldNames()), deletes=gone)
        summed.unpersist()

    return _start(binlog, checkpoint, sink, "append", available_now)


def sales_report(table: KeyedTable) -> DataFrame:
    """The daily report as it stands in ``table``."""
    return table.read().where("n != 0").select("customer_name", "total_amount", "created_date")


DETAIL_TABLE_SCHEMA = T.StructType(list(orders.DETAIL_SCHEMA.fields) + [T.StructField("_msg_offset", T.LongType())])


def order_city_detail_stream(feed: DataFrame, load_cities: Callable[[], DataFrame], table: KeyedTable,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the order-detail table current: cities are looked up per micro-batch, the highest offset wins."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        good = orders.parse_order_messages(batch).where(
            F.col("ok") & (F.col("topic") == "orders") & F.col("order_id").isNotNull())
        dim = load_cities().select(F.col("id").alias("_city"), F.col("name").alias("city_name"))
        joined = good.join(dim, good["city_id"] == dim["_city"])
        rows = joined.select("order_id", "city_id", "city_name", "goods_id", "user_id", "price",
                             F.unix_millis("create_time").alias("create_time"), F.col("msg_offset").alias("_msg_offset"))
        stored = table.read().join(rows.select("order_id"), "order_id", "left_semi")
        allrows = stored.unionByName(rows)
        latest = orders.latest_by_key(allrows, ["order_id"], "_msg_offset", DETAIL_TABLE_SCHEMA.fieldNames())
        table.merge(batch_id, upserts=latest.select(*DETAIL_TABLE_SCHEMA.fieldNames()))

    return _start(feed, checkpoint, sink, "append", available_now)


__all__ = ["run_to_end", "word_count_stream", "user_pv_windows_stream", "threshold_alerts_stream",
           "split_on_marker_stream", "loan_merge_stream", "sales_daily_report_stream", "order_city_detail_stream",
           "changelog"]
