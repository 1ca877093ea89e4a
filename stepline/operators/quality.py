"""Row-level data-quality rules.

A rule is a SQL boolean condition over a step's output plus an action:

* ``expect`` keeps every row and reports how many break the condition;
* ``expect_or_drop`` removes the rows that break it;
* ``expect_or_fail`` stops the step if any row breaks it.

A row *passes* a rule only when the condition is true: false and NULL both
break it, as in a SQL ``WHERE``.  Every rule of a step is evaluated on the same
rows, before any drop, so a drop rule can never hide a failure and the report
of one rule does not depend on the others.

All counts of a step come from one aggregate (or one ``observe`` under a
write), so checking any number of rules costs one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPECT = "expect"
EXPECT_OR_DROP = "expect_or_drop"
EXPECT_OR_FAIL = "expect_or_fail"

# The three rule actions config may name, spelled exactly as config spells them.
RULE_ACTIONS = (EXPECT, EXPECT_OR_DROP, EXPECT_OR_FAIL)

FLAG_PREFIX = "__rule_ok_"


@dataclass(frozen=True)
class Rule:
    name: str
    condition: str
    action: str = EXPECT

    def __post_init__(self):
        if self.action not in RULE_ACTIONS:
            raise ValueError(f"unknown rule action {self.action!r}; expected one of {RULE_ACTIONS}")
        if self.condition is None or not str(self.condition).strip():
            raise ValueError(f"rule {self.name!r} has an empty condition")

    @property
    def drops(self) -> bool:
        return self.action == EXPECT_OR_DROP

    @property
    def fails(self) -> bool:
        return self.action == EXPECT_OR_FAIL

    def holds(self) -> Column:
        """True where the condition is true; false where it is false or NULL."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


@dataclass(frozen=True)
class RuleResult:
    position: int
    name: str
    action: str
    passed: int
    failed: int


class RuleViolation(RuntimeError):
    """Raised when fail rules are broken; names each rule and its count."""

    def __init__(self, broken: Sequence[RuleResult], dataset: str | None = None):
        self.broken = list(broken)
        where = f" on {dataset}" if dataset else ""
        detail = "; ".join(f"rule {r.name!r} broken by {r.failed} row(s)" for r in self.broken)
        super().__init__(f"expect_or_fail{where}: {detail}")


def as_rules(rules: Iterable[Rule | dict | tuple]) -> list[Rule]:
    """Accept rules as :class:`Rule`, config dicts or ``(action, name, condition)`` tuples."""
    out = []
    for r in rules or []:
        if isinstance(r, Rule):
            out.append(r)
        elif isinstance(r, dict):
            out.append(Rule(name=r.get("name"), condition=r.get("condition"), action=r.get("expectation_type")))
        else:
            action, name, condition = r
            out.append(Rule(name=name, condition=condition, action=action))
    return out


def flag_names(rules: Sequence[Rule]) -> list[str]:
    return [f"{FLAG_PREFIX}{i}" for i in range(len(rules))]


def with_rule_flags(df: DataFrame, rules: Sequence[Rule], names: Sequence[str] | None = None) -> DataFrame:
    """Every row of ``df`` plus one never-NULL boolean per rule, in rule order."""
    names = list(names) if names is not None else flag_names(rules)
    return df.select("*", *[r.holds().alias(n) for r, n in zip(rules, names)])


def drop_condition(rules: Sequence[Rule]) -> Column | None:
    """The filter that keeps rows passing every drop rule, or None without drop rules.

    The plain conjunction of the conditions is used: a filter already treats a
    NULL result as false, and leaving the conditions unwrapped lets Catalyst
    push them into the scan.
    """
    conds = [F.expr(r.condition) for r in rules if r.drops]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def apply_drop_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    cond = drop_condition(rules)
    return df if cond is None else df.filter(cond)


def rule_metric_columns(rules: Sequence[Rule], flags: Sequence[str]) -> list[Column]:
    """Aggregates giving the row count, each rule's failures and the dropped rows."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~F.col(f)).alias(f"failed_{i}") for i, f in enumerate(flags)]
    drop_flags = [F.col(f) for r, f in zip(rules, flags) if r.drops]
    if drop_flags:
        kept = drop_flags[0]
        for c in drop_flags[1:]:
            kept = kept & c
        metrics.append(F.count_if(~kept).alias("dropped"))
    else:
        metrics.append(F.lit(0).cast("bigint").alias("dropped"))
    return metrics


def results_from_metrics(rules: Sequence[Rule], metrics: dict) -> list[RuleResult]:
    total = int(metrics.get("rows") or 0)
    out = []
    for i, r in enumerate(rules):
        failed = int(metrics.get(f"failed_{i}") or 0)
        out.append(RuleResult(i, r.name, r.action, total - failed, failed))
    return out


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[list[RuleResult], int, int]:
    """Count passes and failures of every rule in one aggregate.

    Returns the per-rule results, the input row count and the number of rows
    the drop rules remove.
    """
    flags = flag_names(rules)
    row = with_rule_flags(df, rules, flags).agg(*rule_metric_columns(rules, flags)).first()
    metrics = row.asDict()
    return results_from_metrics(rules, metrics), int(metrics["rows"]), int(metrics["dropped"])


def broken_fail_rules(results: Sequence[RuleResult]) -> list[RuleResult]:
    return [r for r in results if r.action == EXPECT_OR_FAIL and r.failed > 0]


def rule_report(df: DataFrame, rules: Sequence[Rule], dataset: str | None = None) -> DataFrame:
    """One row per rule: dataset, position, rule_name, action, passed, failed.

    Computed as one global aggregate whose single row is then unfolded into a
    row per rule, entirely inside Spark.
    """
    rules = list(rules)
    flags = flag_names(rules)
    agg = with_rule_flags(df, rules, flags).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~F.col(f)).alias(f"failed_{i}") for i, f in enumerate(flags)],
    )
    entries = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(r.name).cast("string").alias("rule_name"),
            F.lit(r.action).alias("action"),
            (F.col("rows") - F.col(f"failed_{i}")).alias("passed"),
            F.col(f"failed_{i}").alias("failed"),
        )
        for i, r in enumerate(rules)
    ]
    report = agg.select(F.inline(F.array(*entries)))
    return report.select(
        F.lit(dataset).cast("string").alias("dataset"),
        "position",
        "rule_name",
        "action",
        F.col("passed").cast("bigint").alias("passed"),
        F.col("failed").cast("bigint").alias("failed"),
    )


def rule_flags(df: DataFrame, rules: Sequence[Rule], names: Sequence[str]) -> DataFrame:
    """Every row with one true/false column per rule, named by ``names``."""
    return with_rule_flags(df, rules, names)


def broken_drop_rules(rules: Sequence[Rule], flags: Sequence[str]) -> Column:
    """The names of the drop rules that a flagged row breaks, in rule order; unnamed rules are left out."""
    names = [F.when(~F.col(f), F.lit(r.name).cast("string")) for r, f in zip(rules, flags) if r.drops]
    return F.array_compact(F.array(*names)).cast("array<string>")


def kept_by_drop_rules(rules: Sequence[Rule], flags: Sequence[str]) -> Column:
    """Whether a flagged row passes every drop rule."""
    return reduce(lambda a, b: a & b, [F.col(f) for r, f in zip(rules, flags) if r.drops], F.lit(True))


def quarantined_rows(df: DataFrame, rules: Sequence[Rule], column: str = "broken_rules") -> DataFrame:
    """Rows breaking at least one drop rule, with the names of the drop rules they break.

    Names are listed in rule order; warn and fail rules never appear.
    """
    flags = flag_names(rules)
    flagged = with_rule_flags(df, rules, flags).where(~kept_by_drop_rules(rules, flags))
    return flagged.withColumn(column, broken_drop_rules(rules, flags)).drop(*flags)
