"""Points joined to spans against comparing every point with every span."""
from hypothesis import strategies as st

EDGE = st.one_of(st.none(), st.integers(-70, 70), st.integers(-10**15, 10**15), st.integers(-3, 3).map(lambda k: k << 26))


def test_plans_hold_no_nested_loop(spark, sf0001, capsys):
    from tideline.plans import rules

    for query in (rules.rule_fanout, rules.current_rules_export, rules.stored_rule_count):
        query(spark, sf0001).explain()
        plan = capsys.readouterr().out
        assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
