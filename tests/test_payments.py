import datetime as dt
import os
from decimal import Decimal

import pytest

from tideline.plans import payments as P
from tideline.testing.oracle import compare

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 2, tzinfo=UTC)

CASES = ["keyed_mean_of_three", "keyed_mean_ttl", "late_payments", "payment_redeliveries", "recent_payment_history",
         "payment_window_avg", "threshold_alerts", "threshold_alerts_pooled", "payment_day_bounds",
         "payment_calendar_labels"]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_against_sql(spark, name, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(getattr(P, name)(spark, folder), folder, getattr(P, name.upper() + "_SQL"))
    assert ok, msg


def pay(i, payee, amount, ing_s, event_s=None, tid=None):
    ing = T0 + dt.timedelta(seconds=ing_s)
    ev = T0 + dt.timedelta(seconds=ing_s if event_s is None else event_s)
    return (tid if tid is not None else i, ev, payee, None, None if amount is None else Decimal(amount), "CRD", ing)


def test_mean_of_three_example(spark, tables):
    seq = [(5, 10), (6, 2), (5, 20), (6, 3), (7, 1), (5, 31), (5, 7), (6, 9)]
    folder = tables({"payments": [pay(i, k, f"{v}.00", i) for i, (k, v) in enumerate(seq)]})
    got = sorted((r.payee_id, r.chunk, r.avg_cents) for r in P.keyed_mean_of_three(spark, folder).collect())
    assert got == [(5, 0, 2033), (6, 0, 466)]


def test_mean_ttl_drops_partial_chunk(spark, tables):
    rows = [pay(0, 1, "1.00", 0), pay(1, 1, "2.00", 10), pay(2, 1, "3.00", 45), pay(3, 1, "4.00", 50),
            pay(4, 1, "5.00", 55), pay(5, 1, "6.00", 100)]
    folder = tables({"payments": rows})
    got = sorted((r.chunk, r.avg_cents) for r in P.keyed_mean_ttl(spark, folder).collect())
    assert got == [(0, 400)]


def test_threshold_alerts_example(spark, tables):
    a = [120, 30, 99, 150]
    b = [300, 310, 320, 99, 101]
    rows = [pay(i, 1, f"{v}.00", i) for i, v in enumerate(a)] + [pay(10 + i, 2, f"{v}.00", 10 + i) for i, v in enumerate(b)]
    folder = tables({"payments": rows})
    got = sorted((r.payee_id, r.chunk, [int(x) for x in r.amounts]) for r in P.threshold_alerts(spark, folder).collect())
    assert got == [(2, 0, [300, 310, 320])]


def test_threshold_alerts_pooled_one_shard(spark, tables):
    a = [120, 30, 99, 150]
    b = [300, 310, 320, 99, 101]
    rows = [pay(i, 4, f"{v}.00", i) for i, v in enumerate(a)] + [pay(10 + i, 8, f"{v}.00", 10 + i) for i, v in enumerate(b)]
    folder = tables({"payments": rows})
    got = sorted((r.chunk, list(zip(r.payee_ids, [int(x) for x in r.amounts])))
                 for r in P.threshold_alerts_pooled(spark, folder).collect())
    assert got == [(0, [(4, 120), (4, 150), (8, 300)]), (1, [(8, 310), (8, 320), (8, 101)])]


def test_late_payment_ignores_its_own_copy(spark, tables):
    # The second row arrives late; its exact copy arriving with it must not lift the watermark.
    rows = [pay(0, 1, "1.00", 10, 10), pay(1, 1, "1.00", 11, 5), pay(1, 1, "1.00", 11, 5)]
    folder = tables({"payments": rows})
    got = [(r.transaction_id, r.lateness_ms) for r in P.late_payments(spark, folder).collect()]
    assert got == [(1, 4500), (1, 4500)]


def test_day_bounds_and_labels_in_zone(spark, tables):
    when = dt.datetime(2019, 5, 15, 15, 59, 59, 500000, tzinfo=UTC)
    folder = tables({"payments": [(1, when, 1, None, Decimal("1.00"), "CSH", when)]})
    b = P.payment_day_bounds(spark, folder).collect()[0]
    assert b.day_start == dt.datetime(2019, 5, 15, 16, 0) - dt.timedelta(days=1)
    assert b.day_end == dt.datetime(2019, 5, 15, 15, 59, 59)
    lab = P.payment_calendar_labels(spark, folder).collect()[0]
    assert (lab.d, lab.ts, lab.ts_0, lab.d_compact) == ("2019-05-15", "2019-05-15 23:59:59",
                                                        "2019-05-15 23:59:59.0", "20190515")


def test_json_export_round_trip(spark, sf0001):
    import json

    msgs = {r.transaction_id: json.loads(r.value) for r in P.payment_json_export(spark, sf0001).collect()}
    src = P.payments(spark, sf0001).collect()
    for r in src[:200]:
        m = msgs[r.transaction_id]
        assert m["payeeId"] == r.payee_id
        if r.payment_amount is None:
            assert "paymentAmount" not in m
        if r.beneficiary_id is None:
            assert "beneficiaryId" not in m
    order = ["transactionId", "eventTime", "payeeId", "beneficiaryId", "paymentAmount", "paymentType",
             "ingestionTimestamp"]
    for m in list(msgs.values())[:200]:
        keys = list(m)
        assert keys == [k for k in order if k in m]


def test_payments_arriving_together_are_not_late_for_each_other(spark, tables):
    folder = tables({"payments": [pay(0, 1, "1.00", 100, 90, tid=5), pay(1, 1, "2.00", 100, 10, tid=5)]})
    assert P.late_payments(spark, folder).collect() == []
