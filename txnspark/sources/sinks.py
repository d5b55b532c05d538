"""Writing result tables.

Every writer replaces or appends a whole folder through Spark's committers,
so a failed task is retried without leaving partial output behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, by: str = "year", clustered: bool = False) -> None:
    """Replace the table at ``path`` in full, partitioned by ``by``.

    Unless the rows are already ``clustered`` by the partition column (for
    example range-partitioned by date), the ``rebalance`` hint clusters them
    so each task writes few files, while adaptive execution splits a large
    partition value over several tasks (a plain ``repartition(by)`` would
    give each year to one task) and merges small ones.
    """
    out = df if clustered else df.hint("rebalance", by)
    out.write.mode("overwrite").partitionBy(by).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_written(spark, path: str, ddl: str) -> DataFrame:
    """Read a table this library wrote, with its known schema.

    A table written from no rows has no data files and a folder that was
    never written does not exist; both read as an empty table of the same
    schema.  ``ddl`` includes the partition columns of partitioned tables.
    """
    from txnspark.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)
