"""Big and small orders matched one to one as they arrive, with timers for those that wait.

Each order's open events are kept in Spark's keyed state. An event takes part once no earlier one can still come, and a
timer ends the wait of an event without a partner. Timeouts go to outputs of their own as they fire.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tideline.plans import orders
from tideline.streaming.arrivals import keep_arrivals, read_arrivals

#: How far each side's events may be behind its latest one, in seconds.
DELAYS = {"big": 60, "small": 10}
TIMEOUT_SECONDS = 60
EVENT = "at long, msg_offset long, side string, waiting boolean"
OUTCOME = "order_id string, status string, big_msg_offset long, small_msg_offset long, big_ms long, small_ms long"
OUTCOME_FIELDS = [field.split()[0] for field in OUTCOME.split(", ")]
RESULT = "order_id string, status string, big_msg_offset long, small_msg_offset long, big_time timestamp, small_time timestamp"
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
#: The state store that holds lists and timers.
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def match_events(order_id: str, events: Iterable[tuple], upto: float, timeout_ms: int) -> tuple[list[tuple], list[tuple]]:
    """Outcomes of one order's events (as in ``EVENT``) once time has reached ``upto``, and the events that are still open.

    At most one event waits. The next one matches it if it is of the other side and within the timeout, and replaces it otherwise.
    """
    done, later, waiting = [], [], None

    def outcome(status: str, *found: tuple) -> None:
        by_side = {side: (offset, at) for at, offset, side, _ in found}
        big, small = by_side.get("big", (None, None)), by_side.get("small", (None, None))
        done.append((order_id, status, big[0], small[0], big[1], small[1]))

    for event in sorted(map(tuple, events), key=lambda e: (not e[3], e[0], e[1])):
        at, offset, side, waits = event
        if waits:
            waiting = event
            continue
        if at > upto:
            later.append(event)
            continue
        if waiting and at - waiting[0] > timeout_ms:
            outcome(f"{waiting[2]}_timeout", waiting)
            waiting = None
        if waiting and waiting[2] != side:
            outcome("matched", waiting, event)
            waiting = None
            continue
        outcome("pending", event)
        if waiting:
            outcome("superseded", waiting)
        waiting = (at, offset, side, True)
    if waiting and waiting[0] + timeout_ms <= upto:
        outcome(f"{waiting[2]}_timeout", waiting)
        waiting = None
    return done, later + ([waiting] if waiting else [])


class OrderMatcher(StatefulProcessor):
    """Keeps the open events of one order and a timer for the next moment at which one of them is decided."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", EVENT)

    def _advance(self, order_id: str, new: list[tuple], watermark: int) -> Iterator[Row]:
        # Before the first watermark nothing is decided.
        done, still = match_events(order_id, [*self.open.get(), *new], watermark if watermark > 0 else float("-inf"), self.timeout_ms)
        if still:
            self.open.put(still)
            self.handle.registerTimer(max(min(at + self.timeout_ms * waits for at, _, _, waits in still), watermark + 1))
        else:
            self.open.clear()
        named = Row(*OUTCOME_FIELDS)
        for row in done:
            yield named(*row)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        return self._advance(key[0], [(r.at, r.msg_offset, r.side, False) for r in rows], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        return self._advance(key[0], [], timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def _with_times(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("order_id", "status", "big_msg_offset", "small_msg_offset", F.timestamp_millis("big_ms").alias("big_time"),
                           F.timestamp_millis("small_ms").alias("small_time"))


def start_arrivals(feed: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the orders of both topics that are not late: at their arrival the smaller watermark of the two had not passed them."""
    def events(batch: DataFrame) -> DataFrame:
        side = F.when(F.col("topic") == "big_order", "big").when(F.col("topic") == "small_order", "small")
        return orders.parse_order_messages(batch).where("ok").select(
            "order_id", F.unix_millis("create_time").alias("at"), "msg_offset", side.alias("side")).where("side is not null")

    def on_time(rows: DataFrame, reached: dict[str, int | None]) -> DataFrame:
        # A side without events yet leaves the watermark open.
        passed = F.when(F.col("big").isNotNull() & F.col("small").isNotNull(), F.least(*[F.col(s) - d * 1000 for s, d in DELAYS.items()]))
        mark = 1 if None in reached.values() else max(1, min(reached[s] - d * 1000 for s, d in DELAYS.items()))
        return rows.where(passed.isNull() | (F.col("at") >= passed)).select(
            "order_id", "at", "msg_offset", "side", F.timestamp_millis(F.lit(mark)).alias("mark"))

    marks = {side: F.when(F.col("side") == side, F.col("at")) for side in DELAYS}
    return keep_arrivals(feed, out, f"{checkpoint}/arrivals", events, "msg_offset", marks, on_time, available_now)


def start_matching(spark: SparkSession, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Match the orders kept by :func:`start_arrivals`; below ``out``/matches, ``output`` is main, big_timeout or small_timeout.

    The second of delay keeps rows whose mark equals the watermark from being taken for late ones.
    """
    kept = read_arrivals(spark, out, "order_id string, at long, msg_offset long, side string, mark timestamp")
    outcomes = kept.withWatermark("mark", "1 second").groupBy("order_id").transformWithState(
        OrderMatcher(TIMEOUT_SECONDS * 1000), OUTCOME, "append", "eventTime")
    output = F.when(F.col("status").endswith("_timeout"), F.col("status")).otherwise("main")
    writer = (_with_times(outcomes).withColumn("output", output).writeStream.format("parquet").partitionBy("output")
              .option("path", f"{out}/matches").option("checkpointLocation", f"{checkpoint}/matching").outputMode("append"))
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    finally:
        spark.conf.set(STORE_SETTING, before)


def run_matching(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Take all that the feed holds, then stop; a later call with the same folders goes on from there."""
    start_arrivals(feed, out, checkpoint).awaitTermination()
    start_matching(feed.sparkSession, out, checkpoint).awaitTermination()


def matches_so_far(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """All outcomes written, and those that the open events would have if the feed ended here. The state stays as it is."""
    timeout_ms = TIMEOUT_SECONDS * 1000

    @F.udf(returnType=f"array<struct<{OUTCOME.replace(' long', ': long').replace(' string', ': string')}>>")
    def ended(order_id: str, events: list) -> list[tuple]:
        return match_events(order_id, events, float("inf"), timeout_ms)[0]

    state = spark.read.format("statestore").option("stateVarName", "open").load(f"{checkpoint}/matching")
    left = state.groupBy(F.col("key.order_id").alias("order_id")).agg(F.collect_list("list_element").alias("events"))
    rest = _with_times(left.select(F.inline(ended("order_id", "events"))))
    return spark.read.schema(f"{RESULT}, output string").parquet(f"{out}/matches").drop("output").unionByName(rest)
