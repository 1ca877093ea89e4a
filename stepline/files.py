"""Small file-system helpers that go through Hadoop's FileSystem API.

Spark resolves ``file:``, ``hdfs:``, ``s3a:`` and other schemes the same way,
so these work wherever the cluster's storage is.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (with its scheme)."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def delete_own_directory(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself during the same run.

    Only called on staging folders of a write that was rejected, whose name is
    fresh and unknown to any reader.
    """
    try:
        fs, hpath = _path(spark, path)
        if fs.exists(hpath):
            fs.delete(hpath, True)
    except Exception as exc:
        # Leaving an unreferenced staging folder behind is harmless; hiding the
        # step's own outcome behind a cleanup error is not.
        log.warning("could not remove staging folder %s: %s", path, exc)


def parent_and_name(path: str) -> tuple[str, str]:
    stripped = path.rstrip("/")
    head, _, tail = stripped.rpartition("/")
    return head or "/", tail


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see complete or not at all."""
    fs, hpath = _path(spark, path)
    unfinished = hpath.suffix(f".{uuid.uuid4().hex}.unfinished")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(unfinished, hpath):
        raise FileExistsError(path)


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``; none if it does not exist."""
    fs, hpath = _path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))
