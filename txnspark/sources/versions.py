"""Versions of a table folder, of which readers see exactly one.

A new version is written to a folder of its own below ``<table>/_versions``.  It counts from the
moment an empty ``.ready`` file stands beside it, so a job that stops earlier changes
nothing for readers.  Without such a file the table is the folder itself.  Earlier versions are
left for readers that still use them; a storage rule may remove them later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _files(spark: SparkSession, path: str):
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(sc._jsc.hadoopConfiguration()), folder


def _latest(spark: SparkSession, table: str) -> str | None:
    fs, folder = _files(spark, f"{table}/_versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((n.removesuffix(".ready") for n in names if n.endswith(".ready")), default=None)


def current(spark: SparkSession, table: str) -> str:
    """The folder that holds the table now."""
    latest = _latest(spark, table)
    return f"{table}/_versions/{latest}" if latest else table


def next_version(spark: SparkSession, table: str) -> str:
    """A new folder for the version after the current one."""
    number = int((_latest(spark, table) or "v00000000")[1:9]) + 1
    return f"{table}/_versions/v{number:08d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a fully written version the current one."""
    fs, ready = _files(spark, f"{version}.ready")
    fs.create(ready, False).close()
