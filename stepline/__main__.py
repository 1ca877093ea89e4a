"""Command line: run one configured pipeline, or all of them, on the current Spark cluster.

    python -m stepline --config-table ops.pipeline_config --pipeline-id pipeline_007 \\
        --root s3a://bucket/stepline \\
        --base-table main.landing.source_left=s3a://bucket/landing/source_left \\
        --stream-table main.landing.source_arrivals=s3a://bucket/landing/arrivals

A base table that the catalog already holds is given by its name alone
(``--base-table main.landing.source_left``).

On a cluster, ``spark-submit --py-files stepline.zip stepline/__main__.py ...``
takes the same arguments.

Without ``--pipeline-id`` the id is read from the session setting ``pipeline_id``;
with ``--all`` every pipeline of the config table runs.  The step (or pipeline)
report is printed, and the exit status is non-zero unless everything succeeded.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stepline.plans.runner import PipelineRunner
from stepline.workspace import Workspace, shared_folder


def _add_base_tables(ws: Workspace, values: list[str], *, streamable: bool = False) -> None:
    """Declare base tables given as NAME=PATH, or as the NAME of a table in the catalog."""
    for v in values:
        name, sep, path = v.partition("=")
        if sep:
            ws.declare_base_table(name, path, streamable=streamable)
        elif ws.spark.catalog.tableExists(ws.names.table(name)):
            ws.adopt_base_table(name)
        else:
            raise SystemExit(f"the catalog has no table {name!r}; to read files, pass NAME=PATH")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stepline", description="Run configured ETL pipelines with quality rules.")
    parser.add_argument("--config-table", help="catalog table holding the pipeline config (default: setting config_table)")
    parser.add_argument("--pipeline-id", help="pipeline to run (default: setting pipeline_id)")
    parser.add_argument("--all", action="store_true", help="run every pipeline of the config table")
    parser.add_argument("--root", help="shared folder for target files and checkpoints (default: checkpoint folder)")
    parser.add_argument("--base-table", action="append", default=[], help="NAME of a catalog table, or NAME=PATH of Parquet files")
    parser.add_argument("--stream-table", action="append", default=[], help="the same, for a table also read as a stream")
    parser.add_argument("--parallel", type=int, default=4, help="pipelines run at once with --all")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("stepline").getOrCreate()
    ws = Workspace(spark, root=(args.root or f"{shared_folder(spark)}/stepline"))
    _add_base_tables(ws, args.base_table)
    _add_base_tables(ws, args.stream_table, streamable=True)

    config_table = args.config_table or spark.conf.get("config_table", None)
    if not config_table:
        raise SystemExit("no config table: pass --config-table or set config_table")
    config = spark.read.table(config_table)
    runner = PipelineRunner(ws)

    if args.all:
        reports = runner.run_all(config, args.parallel)
        for r in reports:
            print(f"{r.pipeline_id}\t{r.status}\tpublished={r.steps_published}\tfailed_step={r.failed_step}")
        return 0 if all(r.status == "succeeded" for r in reports) else 1

    pipeline_id = args.pipeline_id or spark.conf.get("pipeline_id", None)
    if not pipeline_id:
        raise SystemExit("no pipeline id: pass --pipeline-id or set pipeline_id")
    report = runner.run_pipeline(pipeline_id, config)
    for s in report.steps:
        line = f"{s.step_index}\t{s.target_type}\t{s.target_name}\t{s.status}\trows={s.rows_published}"
        print(line + (f"\t{s.error}" if s.error else ""))
        for r in s.rules:
            print(f"\t{r.position}\t{r.action}\t{r.name}\tpassed={r.passed}\tfailed={r.failed}")
    for step_index, problem in report.problems:
        print(f"rejected\tstep={step_index}\t{problem}")
    return 0 if report.status == "succeeded" else 1


if __name__ == "__main__":
    sys.exit(main())
