"""Streams replayed from several ordered files, stopped and restarted from their checkpoints."""

import os
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.plans import payments, shop
from tideline.sources.tables import read_table, read_table_stream
from tideline.streaming import chunks, jobs, order_matching, rankings


def split_into_files(spark, folder, name, order, parts, target):
    """Write the table as ``parts`` single Parquet files named ``<name>-NNN.parquet``, in order."""
    base = read_table(spark, folder, name)
    numbered = base.withColumn("_i", F.ntile(parts).over(Window.orderBy(*order))).persist()
    os.makedirs(target, exist_ok=True)
    for i in range(1, parts + 1):
        tmp = f"{target}/_tmp-{name}-{i}"
        numbered.where(F.col("_i") == i).drop("_i").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{target}/{name}-{i:03d}.parquet")
    numbered.unpersist()


def drain(query):
    """Wait for a started query; jobs of several queries return None and have ended already."""
    if query is not None:
        jobs.run_to_end(query)


def stream_twice(spark, folder, name, tmp, build, between=lambda: None):
    """Run the stream over the first half of the files, stop, call ``between``, add the rest, restart."""
    src = f"{tmp}/src"
    part_dir = f"{tmp}/parts"
    os.makedirs(src)
    split_into_files(spark, folder, name, ORDERS[name], 6, part_dir)
    files = sorted(f for f in os.listdir(part_dir) if f.startswith(name))
    for f in files[:3]:
        os.rename(f"{part_dir}/{f}", f"{src}/{f}")
    drain(build(read_table_stream(spark, src, name, max_files_per_trigger=1)))
    between()
    for f in files[3:]:
        os.rename(f"{part_dir}/{f}", f"{src}/{f}")
    drain(build(read_table_stream(spark, src, name, max_files_per_trigger=1)))


ORDERS = {"order_feed": ["msg_offset"], "payments": ["ingestion_time", "transaction_id"], "user_behavior": ["line_no"],
          "sales_binlog": ["binlog_offset"], "instalment_updates": ["msg_offset"], "loan_updates": ["msg_offset"]}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_threshold_stream_equals_batch(spark, folder, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, folder, "payments", str(tmp_path),
                 lambda s: jobs.threshold_alerts_stream(s, out, ck))
    got = spark.read.schema(jobs._CHUNK_OUT).parquet(out)
    assert rows(got) == rows(payments.threshold_alerts(spark, folder).select(*jobs._CHUNK_OUT.fieldNames()))


def test_runs_stream_equals_batch(spark, folder, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, folder, "user_behavior", str(tmp_path), lambda s: jobs.split_on_marker_stream(s, out, ck))
    got = spark.read.schema(jobs._RUN_OUT).parquet(out)
    assert rows(got) == rows(shop.split_on_marker(spark, folder))


def test_hot_items_stream_matches_sql(spark, folder, tmp_path):
    from tideline.testing.oracle import compare

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, folder, "user_behavior", str(tmp_path), lambda s: rankings.run_ranking(s, out, ck),
                 lambda: rankings.rankings_so_far(spark, out, ck).collect())
    ok, msg = compare(rankings.rankings_so_far(spark, out, ck), folder, shop.HOT_ITEMS_STREAM_SQL)
    assert ok, msg


def test_order_match_stream_matches_model(spark, folder, tmp_path):
    from tests.stream_oracles import order_match_stream_expected

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, folder, "order_feed", str(tmp_path), lambda s: order_matching.run_matching(s, out, ck),
                 lambda: order_matching.matches_so_far(spark, out, ck).collect())
    got = sorted(((r.order_id, r.status, r.big_msg_offset, r.small_msg_offset)
                  for r in order_matching.matches_so_far(spark, out, ck).collect()), key=repr)
    assert got == sorted(order_match_stream_expected(folder), key=repr)
    # Timeouts were written when they fired, not only at the end.
    assert spark.read.parquet(f"{out}/matches").where("output = 'big_timeout' and status = 'big_timeout'").count() > 0


def test_expiring_means_equal_batch(spark, folder, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, folder, "payments", str(tmp_path), lambda s: chunks.expiring_means(s, out, ck))
    assert rows(spark.read.parquet(out)) == rows(payments.keyed_mean_ttl(spark, folder))


def test_pooled_alerts_equal_batch(spark, sf0001, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream_twice(spark, sf0001, "payments", str(tmp_path), lambda s: chunks.pooled_alerts(s, out, ck))
    assert rows(spark.read.parquet(out)) == rows(payments.threshold_alerts_pooled(spark, sf0001))


def test_payees_share_their_state_in_groups(spark, tables, tmp_path, monkeypatch):
    # Made-up payments of many payees. With one call for each payee there would be as many state rows as payees.
    monkeypatch.setattr(chunks, "GROUPS", 4)
    at = [datetime(2026, 11, 3, 10, 0, k, tzinfo=UTC) for k in range(5)]
    folder = tables({"payments": [(10 * p + k, at[k], p, None, Decimal(f"{100 + k}.50"), "CSH", at[k]) for p in range(40) for k in range(5)]})
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.run_to_end(query := chunks.payee_alerts(read_table_stream(spark, folder, "payments"), out, ck))
    assert rows(spark.read.parquet(out)) == rows(payments.threshold_alerts(spark, folder))
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
