"""Shared set-up of the jobs: a fresh workspace over a folder of Parquet tables.

A job is a function ``(spark, data_dir) -> DataFrame``.  ``data_dir`` holds one
Parquet table per name (``source_left.parquet`` and so on).  The three feeds
are registered as the base tables ``main.landing.source_left``,
``main.landing.source_right`` and ``main.landing.source_arrivals``, exactly as
config names them, in a workspace of the job's own so that jobs sharing one
session never see each other's targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepline.workspace import Workspace

LEFT = "main.landing.source_left"
RIGHT = "main.landing.source_right"
ARRIVALS = "main.landing.source_arrivals"

FEEDS = {LEFT: "source_left", RIGHT: "source_right", ARRIVALS: "source_arrivals"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def open_workspace(spark: SparkSession, data_dir: str, feeds: dict[str, str] | None = None) -> Workspace:
    """A fresh workspace whose base tables are the feeds found in ``data_dir``."""
    ws = Workspace.fresh(spark)
    for name, table in (feeds or FEEDS).items():
        ws.declare_base_table(name, table_path(data_dir, table), streamable=(name == ARRIVALS))
    return ws


def config_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "pipeline_config")


def registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "registered_functions")
