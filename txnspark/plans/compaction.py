"""Merge the many small files that upserts leave in the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.operators import incremental as INC
from txnspark.operators import ledger as L
from txnspark.plans.upsert import _tag, last_cutoff
from txnspark.sources import versions
from txnspark.sources.sinks import read_written


def compact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rewrite a table that ``ledger_upsert`` keeps, with the same rows in fewer files, and return it.

    Of the stored lines only those that the table shows are kept, as a later copy is compared with
    these alone.  All is written beside the old files and then switched over at once: readers see the old or the
    new version, and a run that stops early can just be repeated.  Don't run it during an upsert.
    """
    old = versions.current(spark, table_path)
    cutoff = last_cutoff(spark, old)
    if cutoff is None:
        return INC.read_ledger(spark, table_path)
    new = versions.next_version(spark, table_path)
    raw = read_written(spark, f"{old}/_raw", f"{INC.RAW_DDL}, {INC.PART_DDL}, batch string")
    # An index that is behind compares batch names; that of the last finished upsert makes it look at every line again.
    # An upsert that stopped before it was finished is run again under its own name, which must not be taken here.
    latest = f"upsert-{_tag(cutoff)}"
    kept = L.dedupe(raw).select(*INC.RAW_COLUMNS, *INC.partition_columns("posted_at"), F.lit(latest).alias("batch"))
    INC.overwrite_partitions(kept, f"{new}/_raw", [*INC.PART, "batch"])
    rows = read_written(spark, old, f"{L.LEDGER_DDL}, {INC.PART_DDL}")
    INC.overwrite_partitions(rows, new, INC.PART)
    cutoffs = spark.read.parquet(f"{old}/_cutoffs").agg(F.max("cutoff").alias("cutoff"))
    cutoffs.write.parquet(f"{new}/_cutoffs")
    versions.publish(spark, new)
    return INC.read_ledger(spark, table_path)
