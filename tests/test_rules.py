import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from tests import models
from tideline.plans import rules as R
from tideline.testing.oracle import compare

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 2, tzinfo=UTC)


def feed(lines):
    return [(i + 1, T0 - dt.timedelta(hours=1) + dt.timedelta(milliseconds=i), line) for i, line in enumerate(lines)]


# Rule lines made up for the test, in both forms, with two that must be rejected.
EXAMPLE_RULES = [
    "1,(active),(payee_id),,(payment_amount),(sum),(>),(20),(1)",
    "2,(active),(payee_id),,(COUNT_WITH_RESET_FLINK),(sum),(>=),(2),(1)",
    '{"ruleId":3,"ruleState":"ACTIVE","groupingKeyNames":[],"aggregateFieldName":"payment_amount",'
    '"aggregatorFunctionType":"MIN","limitOperatorType":"LESS","limit":5,"windowMinutes":1}',
    '{"ruleState":"CONTROL","controlType":"EXPORT_RULES_CURRENT"}',
    "4,(active),(payee_id)",
    '{"ruleState":"ACTIVE"}',
]


def test_rule_feed_example(spark, tables):
    folder = tables({"rule_feed": feed(EXAMPLE_RULES)})
    got = {r.seq: r for r in R.rule_feed_ingest(spark, folder).collect()}
    assert [got[i].accepted for i in range(1, 7)] == [True, True, True, True, False, False]
    assert got[1].limit_operator == "GREATER" and got[1].aggregator == "SUM" and got[1].grouping_keys == ["payee_id"]
    assert got[3].grouping_keys == [] and got[3].limit_value == Decimal("5")
    assert got[4].control_type == "EXPORT_RULES_CURRENT" and got[4].grouping_keys is None
    assert got[5].reason and got[6].reason
    exports = R.current_rules_export(spark, folder).collect()
    assert sorted(r.rule_id for r in exports) == [1, 2, 3]


def test_rule_evaluation_example(spark, tables):
    rules = tables({"rule_feed": feed(EXAMPLE_RULES[:4])})
    pays = [(0, T0, 7, None, Decimal("10.00"), "CRD", T0 + dt.timedelta(seconds=100)),
            (1, T0 + dt.timedelta(minutes=1), 7, None, Decimal("10.00"), "CRD", T0 + dt.timedelta(seconds=101)),
            (2, T0 + dt.timedelta(minutes=1), 7, None, Decimal("5.00"), "CRD", T0 + dt.timedelta(seconds=102)),
            (3, T0 + dt.timedelta(minutes=1, milliseconds=1), 7, None, Decimal("1.00"), "CRD",
             T0 + dt.timedelta(seconds=103))]
    folder = tables({"payments": pays})
    import shutil
    shutil.copytree(f"{rules}/rule_feed.parquet", f"{folder}/rule_feed.parquet")
    audit = {(r.rule_id, r.transaction_id): (r.triggering_value, r.violated)
             for r in R.rule_evaluation_audit(spark, folder).collect()}
    assert [audit[(1, t)] for t in range(4)] == [(Decimal(10), False), (Decimal(20), False), (Decimal(25), True),
                                                 (Decimal(16), False)]
    assert [audit[(2, t)] for t in range(4)] == [(Decimal(1), False), (Decimal(2), True), (Decimal(1), False),
                                                 (Decimal(2), True)]
    assert [audit[(3, t)] for t in range(4)] == [(Decimal(10), False), (Decimal(10), False), (Decimal(5), False),
                                                 (Decimal(1), True)]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_rules_engine_matches_row_model(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    versions = [r.asDict(recursive=True) for r in R.rule_versions(spark, folder).collect()]
    cmds = R.rule_feed_ingest(spark, folder).where("accepted AND control_type = 'CLEAR_STATE_ALL'").collect()
    clears = [c.received_at for c in cmds]
    pays = [r.asDict() for r in R.read_table(spark, folder, "payments").collect()]
    expected = models.rule_evaluations(pays, versions, clears)
    got = [r.asDict() for r in R.rule_evaluation_audit(spark, folder).collect()]

    def norm(rows):
        return sorted(((r["rule_id"], r["version"], r["grouping_key"], r["transaction_id"],
                        None if r["triggering_value"] is None else str(Decimal(r["triggering_value"]).normalize()),
                        r["violated"]) for r in rows), key=repr)

    assert norm(got) == norm(expected)
    alerts = R.rule_alerts(spark, folder).count()
    assert alerts == sum(1 for r in expected if r["violated"])


@pytest.mark.parametrize("name", ["payee_trailing_aggregates", "candidate_rule_backtest"])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_single_rule_jobs_against_sql(spark, name, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    ok, msg = compare(getattr(R, name)(spark, folder), folder, getattr(R, name.upper() + "_SQL"))
    assert ok, msg


def test_count_with_reset_against_model(spark, sf0001):
    pays = [r.asDict() for r in R.read_table(spark, sf0001, "payments").collect()]
    version = {"rule_id": 0, "version": 1, "generation": 0, "grouping_keys": ["payee_id"], "rule_state": "ACTIVE",
               "valid_from": dt.datetime(1970, 1, 1), "valid_to": None, "window_minutes": 60,
               "aggregator": "SUM", "aggregate_field": "COUNT_WITH_RESET_FLINK", "limit_operator": "GREATER_EQUAL",
               "limit_value": Decimal(5)}
    expected = sorted((r["transaction_id"], int(r["triggering_value"]))
                      for r in models.rule_evaluations(pays, [version], []) if r["violated"])
    got = sorted((r.transaction_id, r.payment_count) for r in R.payee_count_with_reset(spark, sf0001).collect())
    assert got == expected


def test_alert_messages_are_stored_compressed(spark, tables, tmp_path):
    # Made-up payments.
    folder = tables({"payments": [(k, T0, 7, None, Decimal("30.00"), "CRD", T0) for k in range(3)], "rule_feed": feed(EXAMPLE_RULES[:1])})
    alerts = R.run_rules_engine(spark, folder, str(tmp_path / "out"))
    files = list((tmp_path / "out/alerts").glob("part-*"))
    assert files and all(f.suffix == ".gz" for f in files)
    assert spark.read.text(str(tmp_path / "out/alerts")).count() == alerts.count() == 3


def test_limits_with_spaces_are_rejected(spark, tables):
    line = "1,(active),(payee_id),,(payment_amount),(sum),(>),({}),(1)"
    folder = tables({"rule_feed": feed([line.format(x) for x in ("20", "20 ", " 20", "2.5")])})
    got = R.rule_feed_ingest(spark, folder).orderBy("seq").collect()
    assert [r.accepted for r in got] == [True, False, False, True]


def test_large_amounts_stay_exact_beside_null_amounts(spark, tables):
    big = Decimal("90071992547409.93")
    folder = tables({"payments": [(1, T0, 7, None, big, "CRD", T0), (2, T0, 7, 3, None, "CRD", T0)]})
    got = R.candidate_rule_backtest(spark, folder).collect()
    assert {r.triggering_value for r in got} == {big}


def test_incidents_cover_all_alerts(spark, sf0001):
    gap = dt.timedelta(minutes=60)
    alerts = {}
    for r in R.rule_alerts(spark, sf0001).collect():
        alerts.setdefault((r.rule_id, r.grouping_key), []).append(r)
    want = set()
    for key, found in alerts.items():
        found.sort(key=lambda r: r.ingestion_time)
        run = []
        for r in [*found, None]:
            if run and (r is None or r.ingestion_time - run[-1].ingestion_time > gap):
                amounts = [x.payment_amount for x in run if x.payment_amount is not None]
                want.add((*key, run[0].ingestion_time, run[-1].ingestion_time, len(run), len({x.transaction_id for x in run}),
                          max(amounts, default=None)))
                run = []
            run.append(r)
    assert want and {tuple(r) for r in R.alert_incidents(spark, sf0001).collect()} == want


def test_retention_is_widest_window_plus_longest_delay(spark, tables):
    # Made-up payments and rules; the paused rule has the wider window.
    at = dt.datetime(2026, 11, 3, 10, tzinfo=UTC)
    folder = tables({"payments": [(1, at, 7, 8, None, "CSH", at + dt.timedelta(microseconds=2500)), (2, at, 7, 8, None, "CSH", at)],
                     "rule_feed": [(1, at, "1,(active),(payee_id),(),(payment_amount),(sum),(>),(100),(20)"),
                                   (2, at, "2,(pause),(payee_id),(),(payment_amount),(sum),(>),(100),(90)")]})
    assert [tuple(r) for r in R.payee_history_retention(spark, folder).collect()] == [("payments", 1_200_000, 3, 1_200_003)]


def test_sums_beyond_64_bits_are_exact(spark, tables):
    # Made-up amounts at the limit of their type.
    big = Decimal("9999999999999999.99")
    folder = tables({"payments": [(k, T0, 7, None, big, "CRD", T0) for k in range(40)],
                     "rule_feed": feed(["1,(active),(payee_id),(),(payment_amount),(sum),(>),(100),(20)",
                                        "2,(active),(payee_id),(),(payment_amount),(avg),(>),(100),(20)"])})
    got = R.payee_trailing_aggregates(spark, folder).collect()
    assert sorted(r.sum_amount for r in got) == [big * k for k in range(1, 41)] and {r.avg_amount for r in got} == {big}
    sums = sorted(r.triggering_value for r in R.rule_alerts(spark, folder).where("rule_id = 1").collect())
    assert sums == [big * k for k in range(1, 41)]


def test_evaluations_are_stored_without_what_only_alerts_show(spark, tables, tmp_path):
    # Made-up payments and rules; the second rule is paused and never active again.
    at = [T0 + dt.timedelta(seconds=k) for k in range(4)]
    folder = tables({"payments": [(k, at[k], 7, 8, Decimal("60.00"), "CSH", at[k]) for k in range(4)],
                     "rule_feed": feed(["1,(active),(payee_id),(),(payment_amount),(sum),(>),(100),(20)",
                                        "2,(pause),(payee_id),(),(payment_amount),(sum),(>),(100),(20)"])})
    R.run_rules_engine(spark, folder, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out/audit")).orderBy("transaction_id").collect()
    assert [(r.violated, r.event_time is None, r.payment_amount) for r in stored] == [
        (False, True, None), *[(True, False, Decimal("60.00"))] * 3]
    spans = R._written_spans(spark, R.rule_commands(spark, folder))
    assert {(r.rule_id, r.seen) for r in spans.collect()} == {(1, True), (2, False)}


def test_payments_of_a_pause_count_once_the_rule_is_active_again(spark, tables):
    # Made-up payments, one each while the rule is active, paused, active again and paused for good.
    at = [T0 + dt.timedelta(seconds=10 * k) for k in range(4)]
    line = "1,({}),(payee_id),(),(payment_amount),(sum),(>),(100),(20)"
    folder = tables({"payments": [(k, at[k], 7, 8, Decimal("60.00"), "CSH", at[k] + dt.timedelta(seconds=1)) for k in range(4)],
                     "rule_feed": [(k + 1, at[k], line.format(state)) for k, state in enumerate(["active", "pause", "active", "pause"])]})
    got = R.rule_evaluation_audit(spark, folder).collect()
    assert sorted((r.transaction_id, r.triggering_value) for r in got) == [(0, 60), (2, 180)]


def test_rules_evaluated_in_turns_give_the_same_rows(spark, sf0001, tmp_path, monkeypatch):
    want = sorted(map(repr, R.run_rules_engine(spark, sf0001, str(tmp_path / "at-once")).collect()))
    monkeypatch.setattr(R, "PAYMENTS_A_TURN", 1000)
    alerts = R.run_rules_engine(spark, sf0001, str(tmp_path / "out"))
    assert want and sorted(map(repr, alerts.collect())) == want
    assert spark.read.text(str(tmp_path / "out/alerts")).count() == len(want)
    assert spark.read.parquet(str(tmp_path / "out/audit")).count() == spark.read.parquet(str(tmp_path / "at-once/audit")).count()
    # Files of one write share a name after the number of their task.
    writes = {f.name.split("-", 2)[2].rsplit("-c", 1)[0] for f in (tmp_path / "out/audit").glob("part-*")}
    assert len(writes) > 1


def test_daily_alerts_count_each_key_once_over_all_turns(spark, tables, monkeypatch):
    # Made-up payments of two payees; all state is cleared halfway, so that alerts of one day come from different turns.
    monkeypatch.setattr(R, "PAYMENTS_A_TURN", 1)
    at = [T0 + dt.timedelta(seconds=10 * k) for k in range(6)]
    folder = tables({"payments": [(k, at[k], 7 + k % 2, 8, Decimal("60.00"), "CSH", at[k]) for k in range(6)],
                     "rule_feed": [(1, at[0], "1,(active),(payee_id),(),(payment_amount),(max),(>),(50),(20)"),
                                   (2, at[3], '{"ruleState":"CONTROL","controlType":"CLEAR_STATE_ALL"}')]})
    spans = R._written_spans(spark, R.rule_commands(spark, folder))
    assert len(list(R.turns(R.read_table(spark, folder, "payments"), spans))) == 2
    assert [tuple(r) for r in R.alerts_by_rule_daily(spark, folder).collect()] == [("2026-11-02", 1, 6, 2, Decimal("360.00"))]
