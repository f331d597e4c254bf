"""Count windows over live feeds: every few values of a key, in the order of their arrival.

What a key has gathered so far is kept in Spark's keyed state, which outlives micro-batches and restarts.
Keys share the state of a group, so that a call takes many keys at once.
Time is read from the data only, so that a pause of the job or a faster replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

MEANS = "payee_id long, chunk long, avg_cents long"
POOLED = "shard long, chunk long, payee_ids array<long>, amounts array<decimal(18,2)>, transaction_ids array<long>"
#: Payees are dealt to so many groups. Running streams keep their state by group, so this number must stay.
GROUPS = 1024
#: Chunks handed on at once.
BLOCK = 10_000
#: Stands for null, which comes first in the order of arrival.
NONE = -(1 << 63)
HELD = ["key", "at_us", "transaction_id", "event_us", "cents", "payee_id"]
_STATE = ", ".join(f"{name} array<long>" for name in ["keys", "chunks", *HELD])
_CHUNKS = "key long, chunk long, payee_ids array<long>, cents array<long>, transaction_ids array<long>"


def _write(rows: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _arrived(held: list, frames: Iterator[pd.DataFrame]) -> list[np.ndarray]:
    """The columns ``HELD`` by key and arrival, rows held from earlier micro-batches first."""
    parts = [[np.array(x, np.int64)] for x in held]
    earlier = len(parts[0][0])
    for frame in frames:
        for part, name in zip(parts, HELD, strict=True):
            part.append(frame[name].to_numpy(np.int64, copy=True))
    columns = []
    while parts:
        columns.append(np.concatenate(parts.pop(0)))
    key, at, ids, event, cents, payee = columns
    order = np.lexsort((payee, cents, event, ids, at, np.arange(len(key)) >= earlier, key))
    for k, column in enumerate(columns):
        columns[k] = column[order]
    return columns


def chunks_of(payments: DataFrame, group: Column, key: Column, n: int, ttl_us: int | None = None) -> DataFrame:
    """Every ``n`` payments of a key in the order of their arrival, numbered from 0 by key, as lists.

    ``group`` is a function of ``key``. With ``ttl_us`` a partial chunk is forgotten once its key was silent for so long.
    """

    def take(_: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        known, done, *held = state.get if state.exists else [[]] * (2 + len(HELD))
        columns = _arrived(held, frames)
        key, at, ids, _, cents, payee = columns
        # A run is a key's payments without a silence; its chunks are counted from its start.
        begins = np.ones(len(key), dtype=bool)
        begins[1:] = key[1:] != key[:-1]
        if ttl_us is not None:
            begins[1:] |= at[1:] - at[:-1] >= ttl_us
        runs = np.flatnonzero(begins)
        length = np.diff(np.append(runs, len(key)))
        full = length // n
        starts = np.repeat(runs, full) + n * (np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full))

        keys = np.union1d(np.array(known, np.int64), key)
        before = np.zeros(len(keys), np.int64)
        before[np.searchsorted(keys, np.array(known, np.int64))] = done
        which = np.searchsorted(keys, key[starts])
        made = np.bincount(which, minlength=len(keys))
        numbers = before[which] + np.arange(len(starts)) - (np.cumsum(made) - made)[which]

        latest = np.append(key[runs][1:] != key[runs][:-1], True)
        rest = np.where(latest, length - full * n, 0)
        ends = runs + length
        still = np.repeat(ends - rest, rest) + np.arange(rest.sum()) - np.repeat(np.cumsum(rest) - rest, rest)
        state.update((keys.tolist(), (before + made).tolist(), *[c[still].tolist() for c in columns]))
        for k in range(0, len(starts), BLOCK):
            at_once = slice(k, k + BLOCK)
            rows = starts[at_once, None] + np.arange(n)
            yield pd.DataFrame({"key": key[starts[at_once]], "chunk": numbers[at_once], "payee_ids": list(payee[rows]),
                                "cents": list(cents[rows]), "transaction_ids": list(ids[rows])})

    def known(c: Column) -> Column:
        return F.coalesce(c, F.lit(NONE))

    rows = payments.select(
        group.alias("group"), known(key).alias("key"), known(F.unix_micros("ingestion_time")).alias("at_us"), "transaction_id",
        known(F.unix_micros("event_time")).alias("event_us"), (F.col("payment_amount") * 100).cast("long").alias("cents"),
        known(F.col("payee_id")).alias("payee_id"))
    found = rows.groupBy("group").applyInPandasWithState(take, _CHUNKS, _STATE, "append", GroupStateTimeout.NoTimeout)
    return found.select(
        F.nullif("key", F.lit(NONE)).alias("key"), "chunk", F.transform("payee_ids", lambda x: F.nullif(x, F.lit(NONE))).alias("payee_ids"),
        "cents", F.transform("cents", lambda x: (x.cast("decimal(20,0)") / 100).cast("decimal(18,2)")).alias("amounts"), "transaction_ids")


def _payee_group() -> Column:
    return F.pmod(F.xxhash64("payee_id"), F.lit(GROUPS))


def _at_least(payments: DataFrame, threshold: str) -> DataFrame:
    return payments.where(F.col("payment_amount") >= F.lit(threshold).cast("decimal(18,2)"))


def expiring_means(payments: DataFrame, out: str, checkpoint: str, ttl_seconds: int = 30, n: int = 3,
                   available_now: bool = True) -> StreamingQuery:
    """Each payee's mean of every ``n`` amounts; a partial chunk is forgotten once its payee was silent for ``ttl_seconds``.

    Silence is measured between arrivals of amounts; payments without one neither fill a chunk nor end a silence.
    """
    chunks = chunks_of(payments.where("payment_amount is not null"), _payee_group(), F.col("payee_id"), n, ttl_seconds * 1_000_000)
    means = chunks.select(F.col("key").alias("payee_id"), "chunk", F.expr(f"aggregate(cents, 0L, (a, x) -> a + x) div {n}").alias("avg_cents"))
    return _write(means, out, checkpoint, available_now)


def payee_alerts(payments: DataFrame, out: str, checkpoint: str, threshold: str = "100.00", n: int = 3,
                 available_now: bool = True) -> StreamingQuery:
    """An alert for every ``n``-th payment of at least ``threshold`` of a payee, with the payments that led to it."""
    chunks = chunks_of(_at_least(payments, threshold), _payee_group(), F.col("payee_id"), n)
    return _write(chunks.select(F.col("key").alias("payee_id"), "chunk", "amounts", "transaction_ids"), out, checkpoint, available_now)


def pooled_alerts(payments: DataFrame, out: str, checkpoint: str, shards: int = 4, threshold: str = "100.00", n: int = 3,
                  available_now: bool = True) -> StreamingQuery:
    """An alert for every ``n``-th payment of at least ``threshold`` in each shard of payees, with the payments that led to it."""
    shard = F.pmod(F.col("payee_id"), F.lit(shards)).cast("long")
    chunks = chunks_of(_at_least(payments, threshold), shard, shard, n)
    return _write(chunks.select(F.col("key").alias("shard"), "chunk", "payee_ids", "amounts", "transaction_ids"), out, checkpoint, available_now)
