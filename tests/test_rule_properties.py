"""Invariants of rule evaluation on generated rows: counts add up, drops agree with the flags."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stepline.operators import quality
from stepline.operators.quality import EXPECT, EXPECT_OR_DROP, Rule
from stepline.operators.transforms import key_counts

ROWS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["a", " a", "A ", "b", ""]))),
    max_size=40,
)
RULES = [
    Rule("x positive", "x > 0", EXPECT_OR_DROP),
    Rule("y known", "lower(trim(y)) = 'a'", EXPECT_OR_DROP),
    Rule("x small", "x < 2", EXPECT),
]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_counts_and_drops_agree(spark, rows):
    df = spark.createDataFrame(rows, "x INT, y STRING")
    results, n, dropped = quality.evaluate_rules(df, RULES)
    assert n == len(rows)
    assert all(r.passed + r.failed == n for r in results)

    def ok_x(r):
        return r[0] is not None and r[0] > 0

    def ok_y(r):
        return r[1] is not None and r[1].strip(" ").lower() == "a"

    expected = [r for r in rows if ok_x(r) and ok_y(r)]
    kept = [tuple(r) for r in quality.apply_drop_rules(df, RULES).collect()]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)
    assert dropped == n - len(expected)
    assert results[0].failed == sum(1 for r in rows if not ok_x(r))
    assert quality.quarantined_rows(df, RULES).count() + len(kept) == n


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_key_counts_sum_to_rows(spark, rows):
    df = spark.createDataFrame(rows, "x INT, y STRING")
    counts = key_counts(df, ["x", "y"]).collect()
    assert sum(r["count"] for r in counts) == len(rows)
    assert len(counts) == len(set(rows))
    total = key_counts(df, []).collect()
    assert len(total) == 1 and total[0]["count"] == len(rows)
