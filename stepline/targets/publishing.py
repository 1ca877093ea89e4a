"""Publishing a step's result as a temporary view, a table or a materialized view.

Stored targets (``table`` and ``materialized_view``) are written in one pass:

    scan -> rule flags -> observe(rule counts) -> drop filter -> declared schema -> Parquet

into a *fresh* folder.  Only when no fail rule and no NOT NULL column was
broken is the catalog entry pointed at that folder (``ALTER TABLE ... SET
LOCATION``, or a new entry when the schema changed).  A failed step therefore
leaves the previous contents of its target readable and untouched, and a
rerun replaces rather than appends, so reruns are idempotent.

Temporary views are lazy; their rules are checked by one eager aggregate
before the view is registered, because an assertion inside a lazy view can be
pruned away by whatever later reads it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline import files
from stepline.naming import MATERIALIZED_VIEW, TABLE, TARGET_TYPES, TEMPORARY_VIEW, sql_string, target_name_problem
from stepline.operators import quality, schema as schema_ops
from stepline.operators.quality import Rule, RuleResult
from stepline.workspace import Workspace

PUBLISHED = "published"
FAILED = "failed"

NOT_NULL_PROPERTY = "stepline.not_null_columns"


@dataclass
class StepResult:
    status: str
    rows_published: int | None = None
    rules: list[RuleResult] = field(default_factory=list)
    error: str | None = None
    location: str | None = None
    null_counts: dict[str, int] = field(default_factory=dict)

    @property
    def published(self) -> bool:
        return self.status == PUBLISHED


class TargetRejected(ValueError):
    """The target itself is invalid: an unknown kind or a malformed name."""


def check_target(target_type: str | None, name: str | None) -> None:
    if target_type not in TARGET_TYPES:
        raise TargetRejected(f"unknown target type {target_type!r}; expected one of {TARGET_TYPES}")
    problem = target_name_problem(target_type, name)
    if problem:
        raise TargetRejected(problem)


# -- temporary views --------------------------------------------------------


def publish_view(ws: Workspace, df: DataFrame, name: str, rules: Sequence[Rule] = ()) -> tuple[StepResult, DataFrame]:
    """Register ``df`` with its drop rules applied as session temp view ``name``.

    Returns the step result and the published (lazy) DataFrame.  With broken
    fail rules nothing is registered.
    """
    check_target(TEMPORARY_VIEW, name)
    rules = list(rules)
    if df.isStreaming:
        raise TargetRejected("a streaming result cannot be published as a temporary view")
    results, rows, dropped = quality.evaluate_rules(df, rules)
    broken = quality.broken_fail_rules(results)
    if broken:
        return StepResult(FAILED, None, results, str(quality.RuleViolation(broken, name))), df
    view = quality.apply_drop_rules(df, rules)
    view.createOrReplaceTempView(name)
    return StepResult(PUBLISHED, rows - dropped, results), view


# -- stored targets ---------------------------------------------------------


def counted_or_aggregated(obs: Observation, flagged: DataFrame, metrics_cols) -> dict:
    """The observed counts of a finished write."""
    try:
        return dict(obs.get)
    except Exception:
        # The observation is gone when Catalyst proved the plan empty; the
        # same numbers then come from a plain aggregate.
        return flagged.agg(*metrics_cols).first().asDict()


def _same_layout(old: T.StructType, new: T.StructType) -> bool:
    def key(s: T.StructType):
        return [(f.name, f.dataType.simpleString(), f.metadata.get("comment")) for f in s.fields]

    return key(old) == key(new)


def drop_entry(spark: SparkSession, ident: str) -> None:
    """Remove a table or view from the catalog, if it is there; its files stay."""
    if spark.catalog.tableExists(ident):
        kind = "VIEW" if spark.catalog.getTable(ident).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {ident}")


def point_table(
    ws: Workspace,
    name: str,
    location: str,
    schema: T.StructType,
    comment: str | None,
    not_null: Sequence[str] = (),
) -> str:
    """Point catalog table ``name`` at the Parquet folder ``location``.

    An existing entry with the same columns is re-pointed, which readers see
    as one switch from the old files to the new.  A different schema needs a
    new entry (drop, then create), which is not atomic.
    """
    spark = ws.spark
    ident = ws.names.table(name)
    ws.ensure_database(name)
    comment = comment or ""
    exists = spark.catalog.tableExists(ident) and spark.catalog.getTable(ident).tableType != "VIEW"
    if exists and _same_layout(spark.read.table(ident).schema, schema):
        spark.sql(f"ALTER TABLE {ident} SET LOCATION {sql_string(location)}")
    else:
        drop_entry(spark, ident)
        spark.catalog.createTable(ident, path=location, source="parquet", schema=schema, description=comment)
    props = {"comment": comment, NOT_NULL_PROPERTY: ",".join(not_null)}
    prop_sql = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {ident} SET TBLPROPERTIES ({prop_sql})")
    spark.catalog.refreshTable(ident)
    ws.published.setdefault(name.lower(), []).append(location)
    return ident


def fresh_location(ws: Workspace, name: str) -> str:
    return f"{ws.target_folder(name)}/v-{uuid.uuid4().hex}"


def write_and_swap(ws: Workspace, name: str, df: DataFrame, comment: str | None = None) -> str:
    """Write ``df`` to a fresh folder and point table ``name`` at it (no rules)."""
    location = fresh_location(ws, name)
    df.write.parquet(location)
    return point_table(ws, name, location, df.schema, comment)


def publish_stored(
    ws: Workspace,
    df: DataFrame,
    name: str,
    target_type: str = TABLE,
    rules: Sequence[Rule] = (),
    comment: str | None = None,
    declared_schema: str | None = None,
) -> StepResult:
    """Store ``df`` as table or materialized view ``name``, rules applied.

    Both kinds replace the target's contents on every batch run.  Fail rules,
    drop rules, warn rules and NOT NULL columns are all counted by one
    observation on the staged write; the catalog is switched only when no
    fail rule or NOT NULL column was broken.
    """
    check_target(target_type, name)
    if ws.is_base_table(name):
        raise TargetRejected(f"{name!r} is a base table that steps read; a step cannot publish over it")
    rules = list(rules)
    if df.isStreaming:
        if target_type == MATERIALIZED_VIEW:
            raise TargetRejected("a streaming result cannot be published as a materialized view; use a table")
        from stepline.streaming.table import append_stream_to_table

        return append_stream_to_table(ws, df, name, rules, comment, declared_schema)

    declared = schema_ops.parse_declared_schema(declared_schema)
    flags = quality.flag_names(rules)
    flagged = quality.with_rule_flags(df, rules, flags)
    metrics_cols = quality.rule_metric_columns(rules, flags)
    keep = None
    for r, f in zip(rules, flags):
        if r.drops:
            keep = F.col(f) if keep is None else keep & F.col(f)
    not_null = schema_ops.not_null_columns(declared)
    have = {c.lower(): c for c in df.columns}
    for i, col in enumerate(not_null):
        src = F.col(f"`{have.get(col.lower(), col)}`")
        null_kept = src.isNull() if keep is None else (keep & src.isNull())
        metrics_cols.append(F.count_if(null_kept).alias(f"null_{i}"))

    obs = Observation(f"rules_{uuid.uuid4().hex[:8]}")
    observed = flagged.observe(obs, *metrics_cols)
    kept = observed if keep is None else observed.filter(keep)
    kept = kept.select(*[F.col(f"`{c}`") for c in df.columns])
    shaped = schema_ops.apply_declared_schema(kept, declared) if declared is not None else kept

    location = fresh_location(ws, name)
    shaped.write.parquet(location)
    metrics = counted_or_aggregated(obs, flagged, metrics_cols)
    results = quality.results_from_metrics(rules, metrics)
    broken = quality.broken_fail_rules(results)
    null_counts = {col: int(metrics.get(f"null_{i}") or 0) for i, col in enumerate(not_null)}
    for i, (col, nulls) in enumerate(null_counts.items()):
        if nulls:
            broken.append(RuleResult(len(rules) + i, f"{col} NOT NULL", quality.EXPECT_OR_FAIL, 0, nulls))
    if broken:
        files.delete_own_directory(ws.spark, location)
        return StepResult(FAILED, None, results, str(quality.RuleViolation(broken, name)), null_counts=null_counts)

    point_table(ws, name, location, shaped.schema, comment, not_null)
    rows = int(metrics["rows"]) - int(metrics["dropped"])
    return StepResult(PUBLISHED, rows, results, location=location, null_counts=null_counts)


def publish(
    ws: Workspace,
    df: DataFrame,
    target_type: str,
    name: str,
    rules: Sequence[Rule] = (),
    comment: str | None = None,
    declared_schema: str | None = None,
) -> tuple[StepResult, DataFrame | None]:
    """Publish ``df`` as a target of any kind; returns the result and, for views, the view."""
    if target_type == TEMPORARY_VIEW:
        # A temporary view takes no comment or schema; both are ignored.
        return publish_view(ws, df, name, rules)
    return publish_stored(ws, df, name, target_type, rules, comment, declared_schema), None
