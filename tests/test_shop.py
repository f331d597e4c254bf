import os

import pandas as pd
import pytest

from tideline.operators import approx
from tideline.plans import shop
from tideline.testing.oracle import compare

CASES = [
    (shop.hot_items, shop.HOT_ITEMS_SQL),
    (shop.item_sliding_counts, shop.ITEM_SLIDING_COUNTS_SQL),
    (shop.category_hot_items, shop.CATEGORY_HOT_ITEMS_SQL),
    (shop.late_behavior_rows, shop.LATE_BEHAVIOR_ROWS_SQL),
    (shop.split_on_marker, shop.SPLIT_ON_MARKER_SQL),
    (shop.user_pv_windows, shop.USER_PV_WINDOWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_against_sql(spark, fn, sql, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(fn(spark, folder), folder, sql)
    assert ok, msg


def test_hot_items_approx_is_exact_for_small_catalogues(spark, sf0001):
    ok, msg = compare(shop.hot_items_approx(spark, sf0001), sf0001, shop.HOT_ITEMS_SQL)
    assert ok, msg


def test_hot_items_approx_bound_with_few_counters(spark, sf0001):
    # With 2 counters per window the estimates may exceed the truth, but by at most N / 3.
    got = {(r.window_end, r.item_id): r.view_count for r in shop.hot_items_approx(spark, sf0001, counters=2).collect()}
    exact = {(r.window_start, r.window_end, r.item_id): r.view_count
             for r in shop.item_sliding_counts(spark, sf0001).collect()}
    totals, counts = {}, {}
    for (_, end, item), c in exact.items():
        totals[end] = totals.get(end, 0) + c
        counts[(end, item)] = c
    for (end, item), v in got.items():
        true = counts.get((end, item), 0)
        assert true <= v <= true + totals[end] / 3


def test_split_on_marker_example(spark, tables):
    # One user's clicks, made up for the test; None is a purchase, and the last run stays open.
    clicks = [12, 15, None, 40, None, 70, 80, 90, 70, None, 33]
    rows = [(i, 9, item or 5, 1, "pv" if item else "buy", 1793577600 + i) for i, item in enumerate(clicks)]
    folder = tables({"user_behavior": rows})
    got = [(r.segment, r.n, r.text) for r in shop.split_on_marker(spark, folder).orderBy("segment").collect()]
    assert got == [(0, 2, "12 15 "), (1, 1, "40 "), (2, 4, "70 80 90 70 ")]


def test_pv_line_ingest_reasons(spark, tables):
    # Page-view lines made up for the test: good, trailing space, doubled space, tab, ms time, empty.
    lines = ["u1 10 3 pv 1793577600", "u1 10 3 pv 1793577600  ", "u1  10 3 pv 1793577600",
             "u1\t10 3 pv 1793577600", "u1 10 3 pv 1793577600000", "", "u2 x 3 pv 1793577600", None]
    folder = tables({"pv_lines": [(i, s) for i, s in enumerate(lines)]})
    got = {r.line_no: (r.ok, r.reason is None) for r in shop.pv_line_ingest(spark, folder).collect()}
    assert got == {0: (True, True), 1: (True, True), 2: (False, False), 3: (False, False), 4: (False, False),
                   5: (False, False), 6: (False, False), 7: (False, False)}


def test_late_rows_example(spark, tables):
    ts = [100, 105, 103, 110, 90, 111]
    folder = tables({"user_behavior": [(i, 1, 1, 1, "pv", t) for i, t in enumerate(ts)]})
    got = [(r.line_no, r.watermark, r.lateness_s) for r in shop.late_behavior_rows(spark, folder).orderBy("line_no").collect()]
    assert got == [(2, 105, 2), (4, 110, 20)]


def test_hot_items_approx_ranks_a_window_of_equally_rare_items(spark, tables):
    folder = tables({"user_behavior": [(i, 1, i, 1, "pv", 1_793_577_600) for i in range(5000)]})
    got = shop.hot_items_approx(spark, folder).collect()
    assert len(got) == 36 and {r.rank for r in got} == {1, 2, 3}


def test_page_view_time_with_line_end_is_rejected(spark, tables):
    folder = tables({"pv_lines": [(0, "u 1 2 pv 1793577600"), (1, "u 1 2 pv 1793577600\r")]})
    assert {r.line_no: r.ok for r in shop.pv_line_ingest(spark, folder).collect()} == {0: True, 1: False}


def test_sliding_windows_are_filled_after_the_shuffle(spark, sf0001):
    plan = shop.item_sliding_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_summaries_hold_one_block_at_a_time(monkeypatch):
    monkeypatch.setattr(approx, "BLOCK", 100)
    taken = []

    def batches():
        for k in range(10):
            taken.append(k)
            yield pd.DataFrame({"t": 7, "item": range(60 * k, 60 * k + 60)})

    found = approx._partial_summaries(5, 300)(batches())
    first = next(found)
    assert len(taken) == 2 and len(first) == 5
    assert sum(x["cnt"].sum() + x["slack"].sum() for x in [first, *found]) == 5
