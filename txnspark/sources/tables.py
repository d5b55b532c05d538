"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.  Filters and projections applied
    to the result reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def txn_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_lines")


def txn_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_vectors")


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def stmt_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stmt_files")


def mapping_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mapping_overrides")


def category_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "category_rules")
