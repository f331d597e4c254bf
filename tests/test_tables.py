import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tideline.plans import loans, sales
from tideline.testing.oracle import compare

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 2, tzinfo=UTC)


def test_partial_update_example(spark, tables):
    inst = [(0, T0, 1, 0.5, 100), (1, T0 + dt.timedelta(seconds=2), 1, None, 110)]
    loan = [(0, T0 + dt.timedelta(seconds=1), 1, 9.0, 90)]
    folder = tables({"instalment_updates": inst, "loan_updates": loan})
    r = loans.loan_merge(spark, folder).collect()[0]
    assert (r.down_payment, r.order_amt, r.update_time, r.etl_time) == (None, 9.0, 110, None)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_loan_merge_against_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(loans.loan_merge(spark, folder), folder, loans.LOAN_MERGE_SQL)
    assert ok, msg


def canal(offset, typ, data, old=None):
    # Change messages made up for the test, in the canal envelope.
    return (offset, T0, json.dumps({"data": data, "old": old, "type": typ, "isDdl": False,
                                    "table": "sales_order_header", "pkNames": ["id"]}))


def row(i, org, amount):
    return {"id": str(i), "dsp_org_name": org, "pay_amount": amount, "total_amount": amount, "is_delete": "0",
            "created_date": "2026-11-02 10:00:00"}


def test_change_log_example(spark, tables):
    msgs = [canal(0, "INSERT", [row(1, "A", "10.00"), row(2, "A", "5.00")])]
    folder = tables({"sales_binlog": msgs})
    assert {(r.customer_name, r.total_amount) for r in sales.sales_daily_report(spark, folder).collect()} == {
        ("A", Decimal("15.00"))}
    msgs.append(canal(1, "UPDATE", [row(1, "A", "12.00")], [{"pay_amount": "10.00"}]))
    msgs.append(canal(2, "UPDATE", [row(2, "B", "5.00")], [{"dsp_org_name": "A"}]))
    msgs.append((3, T0, '{"data":null,"type":"ALTER","isDdl":true,"sql":"alter table x"}'))
    folder = tables({"sales_binlog": msgs})
    got = {(r.customer_name, r.total_amount) for r in sales.sales_daily_report(spark, folder).collect()}
    assert got == {("A", Decimal("12.00")), ("B", Decimal("5.00"))}
    msgs.append(canal(4, "DELETE", [row(2, "B", "5.00")]))
    folder = tables({"sales_binlog": msgs})
    got = {(r.customer_name, r.total_amount) for r in sales.sales_daily_report(spark, folder).collect()}
    assert got == {("A", Decimal("12.00"))}
    snap = {r.id: r.pay_amount for r in sales.sales_order_snapshot(spark, folder).collect()}
    assert snap == {1: Decimal("12.00")}
    images = sales.sales_changelog_rows(spark, folder).collect()
    assert sum(r.weight for r in images) == 1


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sales_report_against_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(sales.sales_daily_report(spark, folder), folder, sales.SALES_DAILY_REPORT_SQL)
    assert ok, msg


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sales_leaderboard_against_sql(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(sales.sales_org_leaderboard(spark, folder), folder, sales.SALES_ORG_LEADERBOARD_SQL)
    assert ok, msg
