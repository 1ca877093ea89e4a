"""Rule semantics on small rows built here, NULLs and repeats included."""

import pytest

from stepline.operators import quality
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL, Rule
from stepline.targets import publish_stored, publish_view
from stepline.workspace import Workspace

ROWS = [(1, 5, "x"), (2, -1, "y"), (3, None, "z"), (4, 7, None), (5, -2, None), (5, -2, None)]
SCHEMA = "id INT, a INT, b STRING"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture()
def ws(spark):
    return Workspace.fresh(spark)


def ids(frame):
    return sorted(r.id for r in frame.collect())


def test_warn_keeps_rows_and_counts_null_as_failure(df):
    results, rows, dropped = quality.evaluate_rules(df, [Rule("a positive", "a > 0", EXPECT)])
    assert (rows, dropped) == (6, 0)
    assert (results[0].passed, results[0].failed) == (2, 4)


def test_drop_removes_false_and_null(df):
    kept = quality.apply_drop_rules(df, [Rule("a positive", "a > 0", EXPECT_OR_DROP)])
    assert ids(kept) == [1, 4]


def test_two_drop_rules_are_counted_on_the_same_rows(df):
    rules = [Rule("a positive", "a > 0", EXPECT_OR_DROP), Rule("b present", "b IS NOT NULL", EXPECT_OR_DROP)]
    results, rows, dropped = quality.evaluate_rules(df, rules)
    assert [r.failed for r in results] == [4, 3]
    assert dropped == 5
    assert ids(quality.apply_drop_rules(df, rules)) == [1]


def test_rule_order_does_not_change_published_rows(ws, df):
    rules = [Rule("a positive", "a > 0", EXPECT_OR_DROP), Rule("b present", "b IS NOT NULL", EXPECT_OR_DROP),
             Rule("warn", "id < 3", EXPECT)]
    a = publish_stored(ws, df, "main.t.order_a", rules=rules)
    b = publish_stored(ws, df, "main.t.order_b", rules=list(reversed(rules)))
    assert a.rows_published == b.rows_published == 1
    assert ids(ws.table("main.t.order_a")) == ids(ws.table("main.t.order_b")) == [1]


def test_drop_cannot_hide_a_failure(ws, df):
    rules = [Rule("a positive", "a > 0", EXPECT_OR_DROP), Rule("a must be positive", "a > 0", EXPECT_OR_FAIL)]
    result = publish_stored(ws, df, "main.t.hidden", rules=rules)
    assert not result.published
    assert "a must be positive" in result.error and "4 row" in result.error
    assert not ws.spark.catalog.tableExists(ws.names.table("main.t.hidden"))


def test_fail_rule_that_holds_publishes_everything(ws, df):
    result = publish_stored(ws, df, "main.t.ok", rules=[Rule("id positive", "id > 0", EXPECT_OR_FAIL)])
    assert result.published and result.rows_published == 6
    assert ids(ws.table("main.t.ok")) == [1, 2, 3, 4, 5, 5]


def test_empty_input_counts_nothing(ws, spark):
    empty = spark.createDataFrame([], SCHEMA)
    result = publish_stored(ws, empty, "main.t.empty", rules=[Rule("a positive", "a > 0", EXPECT_OR_FAIL)])
    assert result.published and result.rows_published == 0
    assert [(r.passed, r.failed) for r in result.rules] == [(0, 0)]


def test_view_with_broken_fail_rule_is_not_registered(ws, df, spark):
    result, _ = publish_view(ws, df, "never_registered_view", [Rule("b present", "b IS NOT NULL", EXPECT_OR_FAIL)])
    assert not result.published
    assert not spark.catalog.tableExists("never_registered_view")


def test_report_has_one_row_per_rule_in_order(df):
    rules = [Rule("a positive", "a > 0", EXPECT), Rule("b present", "b IS NOT NULL", EXPECT_OR_DROP)]
    rows = quality.rule_report(df, rules, "d").orderBy("position").collect()
    assert [(r.position, r.rule_name, r.passed, r.failed) for r in rows] == [(0, "a positive", 2, 4), (1, "b present", 3, 3)]


def test_quarantine_lists_only_drop_rules(df):
    rules = [Rule("a positive", "a > 0", EXPECT_OR_DROP), Rule("warn b", "b IS NOT NULL", EXPECT)]
    q = {(r.id, tuple(r.broken_rules)) for r in quality.quarantined_rows(df, rules).collect()}
    assert q == {(2, ("a positive",)), (3, ("a positive",)), (5, ("a positive",))}
    assert quality.quarantined_rows(df, rules).count() + quality.apply_drop_rules(df, rules).count() == 6


def test_unknown_action_is_refused():
    with pytest.raises(ValueError):
        Rule("r", "a > 0", "warn")
