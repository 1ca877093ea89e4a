"""Streaming tables: append a stream to a table with quality rules, exactly once.

A ``table`` target whose function returns a streaming DataFrame is fed one micro-batch at a
time.  Each batch is written once, with the rules counted on the way; rows that break a drop
rule are left out or set aside in a side table.  The batch's rows in both tables and its rule
counts then become valid together (see :mod:`stepline.targets.commits`).  All rules see
every row, so a drop can never hide a broken fail rule; that stops the stream, and nothing of
the batch counts.

``trigger(availableNow=True)`` processes what has landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline import files
from stepline.operators import quality, schema as schema_ops
from stepline.operators.quality import Rule, RuleResult
from stepline.targets.commits import (
    BATCH,
    BY_BATCH,
    DROPPED,
    KEPT,
    OUTCOME,
    Commit,
    CommitLog,
    PartTable,
    fresh_batch_folder,
    parts_name,
    run_stream,
)
from stepline.targets.publishing import FAILED, PUBLISHED, StepResult, check_target, counted_or_aggregated
from stepline.workspace import Workspace

BROKEN_RULES = "broken_rules"


def stream_rule_batches(ws: Workspace, name: str) -> DataFrame:
    """Rule counts of a streaming target per committed micro-batch.

    Columns: batch_id, position, rule_name, action, passed, failed.
    """
    return CommitLog(ws, name).rule_counts()


def stream_rule_totals(ws: Workspace, name: str) -> DataFrame:
    """Rule totals of a streaming target over all committed batches of all runs.

    Columns: position, rule_name, action, passed, failed.
    """
    return stream_rule_batches(ws, name).groupBy("position", "rule_name", "action").agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed")
    )


def append_stream_to_table(
    ws: Workspace,
    stream: DataFrame,
    name: str,
    rules: Sequence[Rule] = (),
    comment: str | None = None,
    declared_schema: str | None = None,
    quarantine: str | None = None,
) -> StepResult:
    """Append everything that has landed in ``stream`` to table ``name``, rules applied.

    With ``quarantine``, rows that break a drop rule go to that table, with the names of these
    rules in ``broken_rules``.  A declared schema sets the names, order, types and comments of
    the columns; a stream that does not fit it raises ``SchemaConflict`` before anything is read.

    Returns the per-rule counts of the batches this run committed.  On a broken fail rule,
    or a NULL that a kept row has in a NOT NULL column, the status is failed.
    """
    check_target("table", name)
    if quarantine is not None:
        check_target("table", quarantine)
    if not stream.isStreaming:
        raise ValueError("append_stream_to_table needs a streaming DataFrame")
    rules = list(rules)
    flags = quality.flag_names(rules)
    kept = quality.kept_by_drop_rules(rules, flags)
    declared = schema_ops.parse_declared_schema(declared_schema)
    required = schema_ops.not_null_columns(declared)
    columns = [F.col(f"`{c}`") for c in stream.columns] if declared is None else schema_ops.declared_columns(stream.schema, declared)
    schema = stream.select(*columns).schema
    target = PartTable(parts_name(name), schema, BY_BATCH, name, comment)
    tables = [target]
    if quarantine is not None:
        with_rules = T.StructType([*schema.fields, T.StructField(BROKEN_RULES, T.ArrayType(T.StringType()))])
        tables.append(PartTable(parts_name(quarantine), with_rules, BY_BATCH, quarantine))

    def write_batch(batch: DataFrame, batch_id: int, last: Commit | None) -> Commit:
        flagged = quality.with_rule_flags(batch, rules, flags)
        counts = quality.rule_metric_columns(rules, flags)
        counts += [F.count_if(kept & F.col(f"`{c}`").isNull()).alias(f"null_{i}") for i, c in enumerate(required)]
        observation = Observation(f"rules_{uuid.uuid4().hex[:8]}")
        observed = flagged.observe(observation, *counts)
        folder = fresh_batch_folder(ws, name, batch_id)
        if quarantine is None:
            observed.where(kept).select(*columns).write.parquet(f"{folder}/{OUTCOME}={KEPT}")
        else:
            outcome = F.when(kept, KEPT).otherwise(DROPPED).alias(OUTCOME)
            rows = observed.select(*columns, quality.broken_drop_rules(rules, flags).alias(BROKEN_RULES), outcome)
            rows.write.partitionBy(OUTCOME).parquet(folder)
        found = counted_or_aggregated(observation, flagged, counts)
        results = quality.results_from_metrics(rules, found)
        broken = quality.broken_fail_rules(results) + [
            RuleResult(len(rules) + i, f"{c} NOT NULL", quality.EXPECT_OR_FAIL, 0, found[f"null_{i}"])
            for i, c in enumerate(required)
            if found[f"null_{i}"]
        ]
        if broken:
            files.delete_own_directory(ws.spark, folder)
            raise quality.RuleViolation(broken, name)
        n_kept, n_dropped = found["rows"] - found["dropped"], found["dropped"]
        outcomes = [(target, n_kept, KEPT), *((side, n_dropped, DROPPED) for side in tables[1:])]
        parts = [(table.name, {BATCH: batch_id}, f"{folder}/{OUTCOME}={o}") for table, n, o in outcomes if n]
        counted = [
            {"position": r.position, "rule_name": r.name, "action": r.action, "passed": r.passed, "failed": r.failed}
            for r in results
        ]
        return Commit(batch_id, parts, counted, (last.total_rows if last else 0) + n_kept)

    made: list[Commit] = []
    error = None
    try:
        run_stream(ws, stream, name, tables, write_batch, made)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    results = [
        RuleResult(i, r.name, r.action, *(sum(c.rules[i][k] for c in made) for k in ("passed", "failed")))
        for i, r in enumerate(rules)
    ]
    if error is not None:
        return StepResult(FAILED, None, results, error)
    last = CommitLog(ws, name).last()
    return StepResult(PUBLISHED, last.total_rows if last else 0, results, location=ws.target_folder(name))
