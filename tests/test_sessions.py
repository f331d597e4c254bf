"""Sessions, rank changes and row histories on small tables made up for the tests, with results worked out by hand."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F
from tideline.plans import sales, shop


def test_visits_end_after_half_an_hour(tables, spark):
    lines = [(1, 7, 1, 1, "pv", 1000), (2, 7, 1, 1, "buy", 2800), (3, 7, 2, 1, "PV", 4601), (4, 7, 2, 1, None, 4601),
             (5, 8, 1, 1, "cart", 5000), (6, 7, 3, 1, "fav", 900), (7, 7, 1, 1, "pv", 1000)]
    got = {tuple(r) for r in shop.user_sessions(spark, tables({"user_behavior": lines})).collect()}
    assert got == {(7, 900, 2800, 4, 2, 2, 0, 1, 1), (7, 4601, 4601, 2, 1, 0, 0, 0, 0), (8, 5000, 5000, 1, 1, 0, 1, 0, 0)}


def test_rank_changes_alternate(spark, sf0001):
    changes = shop.hot_item_rank_changes(spark, sf0001).persist()
    top = {(r.window_end, r.item_id): r["rank"] for r in shop.hot_items(spark, sf0001).collect()}
    step, want = timedelta(minutes=5), set()
    for (end, item), rank in top.items():
        if (end - step, item) not in top:
            want.add((end, item, "entered", rank))
        if (end + step, item) not in top:
            want.add((end + step, item, "left", rank))
    assert {tuple(r) for r in changes.collect()} == want and changes.count() == len(want)


def test_history_goes_on_after_a_delete(spark, tables):
    at = [datetime(2026, 11, 3, 10, k, tzinfo=UTC) for k in range(5)]

    def message(kind: str, old: str = "null", **row: str) -> str:
        fields = ",".join(f'"{k}":"{v}"' for k, v in row.items())
        return f'{{"type":"{kind}","isDdl":false,"data":[{{{fields}}}],"old":{old}}}'

    binlog = [(1, at[0], message("INSERT", id="5", pay_amount="1.00", sale_order_status="new")),
              (2, at[1], message("UPDATE", '[{"pay_amount":"1.00"}]', id="5", pay_amount="2.00", sale_order_status="paid")),
              (3, at[2], message("DELETE", id="5", pay_amount="2.00")), (4, at[3], message("INSERT", id="5", pay_amount="3.00")),
              (5, at[4], message("DELETE", id="6"))]
    got = sales.sales_order_history(spark, tables({"sales_binlog": binlog})).orderBy("id", "version")
    minute = F.minute
    assert [tuple(r) for r in got.select("id", "version", minute("valid_from"), minute("valid_to"), "deleted",
                                         F.col("pay_amount").cast("int"), "sale_order_status").collect()] == [
        (5, 1, 0, 1, False, 1, "new"), (5, 2, 1, 2, True, 2, "paid"), (5, 3, 3, None, False, 3, None)]


def test_open_versions_are_the_snapshot(spark, sf0001):
    history = sales.sales_order_history(spark, sf0001).where("valid_to is null")
    snapshot = sales.sales_order_snapshot(spark, sf0001).where("id is not null")
    columns = snapshot.columns
    assert history.select(columns).exceptAll(snapshot).count() == snapshot.exceptAll(history.select(columns)).count() == 0
