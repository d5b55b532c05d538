"""Gap-free global numbering of a DataFrame in a total sort order.

A ``row_number()`` window without a partition moves every row into one task.
Instead the rows are range-partitioned on the sort key (Spark samples the key
to pick balanced split points, so a hot value of the leading column is split
by the following columns), sorted inside each partition, and numbered by
offset-within-partition plus the row count of all earlier partitions.

The range split points come from sampling, and each evaluation of the plan
samples afresh, so the partitioned and locally numbered rows are written once
with a reliable ``checkpoint()`` into the session's checkpoint folder.  The
partition counts (one row per partition) and the final numbers are then
computed from that one copy, which also survives the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnspark.session import work_root

_PID = "__seq_pid"
_MID = "__seq_mid"


def number_rows(df: DataFrame, order: list[Column], name: str = "row_seq",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (unique keys) for the numbers to be
    deterministic.  Without ``partitions`` the range exchange uses the
    session's shuffle partitions and adaptive execution may merge adjacent
    small ranges, which keeps the order.
    """
    spark = df.sparkSession
    work_root(spark)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # monotonically_increasing_id packs the partition id in the upper 31 bits
    # and the position inside the partition in the lower 33 bits.
    ranked = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .withColumn(_MID, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33))
        .checkpoint(eager=True)
    )
    local = F.col(_MID)
    counts = ranked.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__start"),
    )
    return (
        ranked.join(F.broadcast(starts), _PID)
        .withColumn(name, F.coalesce(F.col("__start"), F.lit(0)) + local)
        .drop(_PID, _MID, "__start")
    )
