"""Targets of several tables that change together, one batch at a time.

Every batch writes its files to a fresh folder.  One small commit record then names these
files, the partitions they make up and the counts of the batch's rules.  Writing the record
is the one step that decides whether the batch counts.

The catalog follows the records: the files become partitions of a table of their own, and
readers use views of that table.  After a stop at any point, the next run brings the
catalog up to the last record.  A stream also hands over again the micro-batch that has no
end in its checkpoint; if that one has a record, nothing is written twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepline import files
from stepline.naming import quote_identifier, sql_string
from stepline.sources import table_properties
from stepline.targets.publishing import drop_entry
from stepline.workspace import Workspace

RECORD_SCHEMA = (
    "batch_id bigint, rules array<struct<position: int, rule_name: string, action: string, passed: bigint, failed: bigint>>"
)


UP_TO = "stepline.up_to_batch"
BATCH, OUTCOME = "stepline_batch", "stepline_outcome"
KEPT, DROPPED = "kept", "dropped"
BY_BATCH = T.StructType([T.StructField(BATCH, T.LongType())])


def parts_name(name: str) -> str:
    """The table that holds the files which the view ``name`` shows."""
    return f"{name}_parts"


@dataclass
class Commit:
    """What one batch changed.  A part is a table's name, partition values and folder.

    ``shown`` has the first and last batch whose rows a table shows; it shows all if it is not there.
    """

    batch_id: int
    parts: list[tuple[str, dict[str, int | str], str]] = field(default_factory=list)
    rules: list[dict] = field(default_factory=list)
    total_rows: int = 0
    buckets: int = 0
    shown: dict[str, tuple[int, int]] = field(default_factory=dict)


class CommitLog:
    """The commit records of one streaming target, one small file each."""

    def __init__(self, ws: Workspace, name: str):
        self.spark = ws.spark
        self.folder = f"{ws.checkpoint_folder(name)}_commits"

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/{batch_id}.json"

    def find(self, batch_id: int) -> Commit | None:
        text = files.read_file(self.spark, self.path(batch_id))
        return None if text is None else Commit(**json.loads(text))

    def add(self, commit: Commit) -> None:
        files.write_new_file(self.spark, self.path(commit.batch_id), json.dumps(commit.__dict__))

    def batch_ids(self) -> list[int]:
        names = files.file_names(self.spark, self.folder)
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def last(self) -> Commit | None:
        ids = self.batch_ids()
        return self.find(ids[-1]) if ids else None

    def rule_counts(self) -> DataFrame:
        """batch_id, position, rule_name, action, passed and failed of every committed batch."""
        records = self.spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", "*.json").json(self.folder)
        return records.select("batch_id", F.inline("rules"))


@dataclass(frozen=True)
class PartTable:
    """A table whose partitions lie in the folders that commit records name.

    ``view`` is the name under which readers see it, without its partition columns.  With
    ``replaced``, a later batch may give a partition another folder.
    """

    name: str
    columns: T.StructType
    partitioned_by: T.StructType
    view: str | None = None
    comment: str | None = None
    replaced: bool = False

    def missing(self, ws: Workspace) -> bool:
        """Whether the table is not there as described.  Its view is made last and dropped first."""
        ident = ws.names.table(self.name)
        if not all(ws.spark.catalog.tableExists(ws.names.table(n)) for n in (self.name, self.view or self.name)):
            return True
        there = [(f.name, f.dataType) for f in ws.spark.read.table(ident).schema]
        return there != [(f.name, f.dataType) for f in [*self.columns, *self.partitioned_by]]

    def create(self, ws: Workspace) -> None:
        """Make the catalog entry anew, without partitions.  No file is touched."""
        ws.ensure_database(self.name)
        ident = ws.names.table(self.name)
        if self.view:
            drop_entry(ws.spark, ws.names.table(self.view))
        ws.spark.sql(f"DROP TABLE IF EXISTS {ident}")
        columns = ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in [*self.columns, *self.partitioned_by])
        keys = ", ".join(quote_identifier(f.name) for f in self.partitioned_by)
        location = sql_string(f"{ws.target_folder(self.name)}/unused")
        ws.spark.sql(f"CREATE TABLE {ident} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION {location}")

    def publish_view(self, ws: Workspace, batches: tuple[int, int] | None = None) -> None:
        if self.view is None:
            return
        condition = " WHERE {} BETWEEN {} AND {}".format(BATCH, *batches) if batches else ""
        ws.ensure_database(self.view)
        notes = {f.name: f.metadata.get("comment") for f in self.columns}
        shown = ", ".join(quote_identifier(c) + (f" COMMENT {sql_string(n)}" if n else "") for c, n in notes.items())
        ws.spark.sql(
            f"CREATE OR REPLACE VIEW {ws.names.table(self.view)} ({shown}) COMMENT {sql_string(self.comment or '')} "
            f"AS SELECT {', '.join(map(quote_identifier, notes))} FROM {ws.names.table(self.name)}{condition}"
        )

    def read(self, ws: Workspace) -> DataFrame:
        return ws.spark.read.table(ws.names.table(self.name))


def partition_clause(values: dict[str, int | str]) -> str:
    pairs = (f"{quote_identifier(k)} = {v if isinstance(v, int) else sql_string(v)}" for k, v in values.items())
    return f"PARTITION ({', '.join(pairs)})"


def show_parts(ws: Workspace, tables: Sequence[PartTable], parts: Sequence[tuple[str, dict[str, int | str], str]]) -> None:
    """Point the catalog's partitions at the given folders; doing it again changes nothing.

    All new partitions of a table appear in one step.  A partition that was there before
    switches from its old folder to the new one by itself.
    """
    for table in tables:
        ident = ws.names.table(table.name)
        own = [(values, sql_string(folder)) for name, values, folder in parts if name == table.name]
        known = {r["partition"] for r in ws.spark.sql(f"SHOW PARTITIONS {ident}").collect()} if table.replaced else set()
        old = [(v, f) for v, f in own if "/".join(f"{k}={x}" for k, x in v.items()) in known]
        new = [f"{partition_clause(v)} LOCATION {f}" for v, f in own if (v, f) not in old]
        if new:
            ws.spark.sql(f"ALTER TABLE {ident} ADD IF NOT EXISTS {' '.join(new)}")
        for values, folder in old:
            ws.spark.sql(f"ALTER TABLE {ident} {partition_clause(values)} SET LOCATION {folder}")
        ws.spark.catalog.refreshTable(ident)


def show_commit(ws: Workspace, tables: Sequence[PartTable], commit: Commit) -> None:
    """Show a commit's parts, and note at the tables that they are up to it."""
    show_parts(ws, tables, commit.parts)
    for table in tables:
        ws.spark.sql(f"ALTER TABLE {ws.names.table(table.name)} SET TBLPROPERTIES ('{UP_TO}' = '{commit.batch_id}')")


def shown_up_to(ws: Workspace, table: PartTable) -> int:
    return int(table_properties(ws.spark, ws.names.table(table.name)).get(UP_TO, -1))


def fresh_batch_folder(ws: Workspace, name: str, batch_id: int) -> str:
    return f"{ws.target_folder(name)}/batch-{batch_id}-{uuid.uuid4().hex}"


def open_tables(ws: Workspace, log: CommitLog, tables: Sequence[PartTable]) -> None:
    """Bring the catalog up to the last commit record, from nothing if need be."""
    last = log.last() or Commit(-1)
    if any(t.missing(ws) for t in tables):
        for table in tables:
            table.create(ws)
        current = {}
        for batch_id in log.batch_ids():
            for name, values, folder in log.find(batch_id).parts:
                current[name, partition_clause(values)] = (name, values, folder)
        show_commit(ws, tables, Commit(last.batch_id, list(current.values())))
    elif any(shown_up_to(ws, t) < last.batch_id for t in tables):
        show_commit(ws, tables, last)
    for table in tables:
        table.publish_view(ws, last.shown.get(table.name))


def run_stream(
    ws: Workspace,
    stream: DataFrame,
    name: str,
    tables: Sequence[PartTable],
    write_batch: Callable[[DataFrame, int, Commit | None], Commit],
    made: list[Commit],
    reads_tables: bool = False,
) -> None:
    """Work off everything that has landed in ``stream``, adding this run's commits to ``made``.

    ``write_batch`` gets a micro-batch, its number and the commit before it, writes files and
    returns the commit.  With ``reads_tables`` it may read what ``tables`` hold, which is the
    state before the batch.  If it raises, the stream stops and nothing of the batch counts.

    Batches show in tables that exist as soon as they are committed.  New tables appear when
    the run has succeeded, or with ``reads_tables`` after the first batch.
    """
    log = CommitLog(ws, name)
    last = log.last()
    shown = last is not None and (reads_tables or not any(t.missing(ws) for t in tables))
    if shown:
        open_tables(ws, log, tables)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal last, shown
        commit = log.find(batch_id)
        if commit is None:
            commit = write_batch(batch, batch_id, last)
            log.add(commit)
            made.append(commit)
        last = commit
        if shown:
            show_commit(ws, tables, commit)
        elif reads_tables:
            open_tables(ws, log, tables)
            shown = True

    writer = stream.writeStream.foreachBatch(commit_batch).option("checkpointLocation", ws.checkpoint_folder(name))
    writer.trigger(availableNow=True).start().awaitTermination()
    if not shown:
        open_tables(ws, log, tables)
