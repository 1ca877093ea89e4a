"""Publishing with the dropped rows set aside, and releasing them once a rule was corrected.

Both tables are written in one pass and change together: a commit record names the files of
both (see :mod:`stepline.targets.commits`).  A release writes only rows that were set aside.
It adds those that now pass to the target and replaces the side table by the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline import files
from stepline.operators import quality
from stepline.operators.quality import Rule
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
    open_tables,
    parts_name,
)
from stepline.targets.publishing import FAILED, PUBLISHED, StepResult, check_target, counted_or_aggregated
from stepline.workspace import Workspace

BROKEN_RULES = "broken_rules"


def both_tables(name: str, aside: str, columns: T.StructType, comment: str | None = None) -> list[PartTable]:
    with_rules = T.StructType([*columns, T.StructField(BROKEN_RULES, T.ArrayType(T.StringType()))])
    return [
        PartTable(parts_name(name), columns, BY_BATCH, name, comment),
        PartTable(parts_name(aside), with_rules, BY_BATCH, aside),
    ]


def write_split(ws: Workspace, df: DataFrame, name: str, batch_id: int, rules: Sequence[Rule]) -> tuple[str, dict]:
    """Write kept and dropped rows to their own folders in one pass; return the folder above them and the counts.

    ``df`` may carry the names of the rules that its rows broke before.
    """
    flags = quality.flag_names(rules)
    broken = quality.broken_drop_rules(rules, flags)
    flagged = quality.with_rule_flags(df, rules, flags)
    changed = ~F.col(BROKEN_RULES).eqNullSafe(broken) if BROKEN_RULES in df.columns else F.lit(True)
    counts = [*quality.rule_metric_columns(rules, flags), F.count_if(changed).alias("changed")]
    observation = Observation(f"rules_{uuid.uuid4().hex[:8]}")
    outcome = F.when(quality.kept_by_drop_rules(rules, flags), KEPT).otherwise(DROPPED)
    rows = flagged.observe(observation, *counts).withColumn(BROKEN_RULES, broken).withColumn(OUTCOME, outcome)
    folder = fresh_batch_folder(ws, name, batch_id)
    rows.drop(*flags).write.partitionBy(OUTCOME).parquet(folder)
    return folder, counted_or_aggregated(observation, flagged, counts)


def split_commit(tables: Sequence[PartTable], batch_id: int, folder: str, counts: dict) -> Commit:
    sizes = (counts["rows"] - counts["dropped"], counts["dropped"])
    found = zip(tables, sizes, (KEPT, DROPPED), strict=True)
    return Commit(batch_id, [(t.name, {BATCH: batch_id}, f"{folder}/{OUTCOME}={outcome}") for t, n, outcome in found if n])


def publish_with_quarantine(
    ws: Workspace, df: DataFrame, name: str, aside: str, rules: Sequence[Rule], comment: str | None = None
) -> StepResult:
    """Store the rows that pass every drop rule as ``name`` and the others as ``aside``.

    The side table has the columns of ``df`` and ``broken_rules``, the names of the drop rules
    that a row breaks.  Both tables replace what they held.  With a broken fail rule both
    stay as they were.
    """
    check_target("table", name)
    check_target("table", aside)
    tables, log = both_tables(name, aside, df.schema, comment), CommitLog(ws, name)
    last = log.last()
    batch_id = last.batch_id + 1 if last else 0
    folder, counts = write_split(ws, df, name, batch_id, rules)
    results = quality.results_from_metrics(rules, counts)
    broken = quality.broken_fail_rules(results)
    if broken:
        files.delete_own_directory(ws.spark, folder)
        return StepResult(FAILED, None, results, str(quality.RuleViolation(broken, name)))
    commit = split_commit(tables, batch_id, folder, counts)
    commit.total_rows = counts["rows"] - counts["dropped"]
    commit.shown = {t.name: (batch_id, batch_id) for t in tables}
    log.add(commit)
    open_tables(ws, log, tables)
    return StepResult(PUBLISHED, commit.total_rows, results, location=folder)


def release_quarantined_rows(ws: Workspace, name: str, aside: str, rules: Sequence[Rule]) -> int:
    """Check the rows of ``aside`` against corrected rules and move those that now pass to ``name``.

    The rows that stay get the names of the drop rules they break now.  Returns the number of
    rows moved.  A release that was stopped is finished or done again by the next one, and one
    that finds nothing to change writes no commit.  Each table changes at once; a reader in
    between the two may see a moved row in both.
    """
    log = CommitLog(ws, name)
    last = log.last()
    if last is None:
        raise LookupError(f"{name!r} was not published with a side table")
    columns = T.StructType([f for f in ws.table(aside).schema if f.name != BROKEN_RULES])
    tables = both_tables(name, aside, columns, ws.spark.catalog.getTable(ws.names.table(name)).description)
    open_tables(ws, log, tables)
    batch_id = last.batch_id + 1
    folder, counts = write_split(ws, ws.table(aside), name, batch_id, rules)
    if not counts["changed"]:
        files.delete_own_directory(ws.spark, folder)
        return 0
    moved = counts["rows"] - counts["dropped"]
    commit = split_commit(tables, batch_id, folder, counts)
    commit.total_rows = last.total_rows + moved
    first, _ = last.shown[tables[0].name]
    commit.shown = {tables[0].name: (first, batch_id), tables[1].name: (batch_id, batch_id)}
    log.add(commit)
    open_tables(ws, log, tables)
    return moved
