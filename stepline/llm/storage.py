"""Where intermediate tables go, and blocks of rows in id order."""

from __future__ import annotations

import re
import tempfile
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's checkpoint folder, which all executors share.

    Only a session whose executors are threads of this process may go without that
    setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stepline-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    The files survive the loss of an executor.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def id_bounds(df: DataFrame, id_column: str, blocks: int) -> list:
    """Ids that begin blocks of about equally many rows; the first block has no bound."""
    shares = [i / blocks for i in range(1, blocks)]
    if not shares:
        return []
    found = df.select(F.percentile_approx(id_column, shares, 10_000).alias("b")).first()["b"]
    return sorted(set(found or []))


def block_of(ids: Column, bounds: list) -> Column:
    """The number of bounds at or below the id."""
    sorted_bounds = np.asarray(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def search(column: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(sorted_bounds, column.to_numpy(), "right"))

    return search(ids)
