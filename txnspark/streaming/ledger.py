"""Continuous ledger and per-account monthly totals from the line feed.

Lines may arrive up to 14 months after posting and are never dropped for
lateness: there is no watermark; each micro-batch re-derives only the
(posting month, account bucket) partitions its lines touch, from the raw
store of all lines received so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.operators import incremental as INC
from txnspark.operators.aggregates import overview
from txnspark.plans.dashboard import MONTHLY_SUMMARY_BY_ACCOUNT_SQL
from txnspark.plans.upsert import LEDGER_UPSERT_SQL
from txnspark.session import fresh_folder
from txnspark.sources.sinks import read_written
from txnspark.streaming.runner import batch_tag, file_stream, run_available

MONTHLY_COLUMNS = ["account_id", "month", "net_amount", "transactions", "income", "expenses"]
MONTHLY_DDL = ("account_id bigint, month string, net_amount decimal(28,2), transactions bigint, "
               "income decimal(28,2), expenses decimal(28,2)")


def ledger_batch_handler(root: str, with_monthly: bool = False):
    """foreachBatch handler that keeps ``<root>/ledger`` (and optionally
    ``<root>/monthly``) equal to the batch ledger of all lines so far."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = INC.stage_lines(batch, f"{root}/raw", batch_tag(batch_id))
        if parts.isEmpty():
            return
        INC.rebuild_ledger_partitions(spark, f"{root}/raw", f"{root}/ledger", parts)
        if with_monthly:
            t = INC.read_partitions(spark, f"{root}/ledger", parts)
            totals = overview(t, ["account_id", "month", *INC.PART]).select(*MONTHLY_COLUMNS, *INC.PART)
            INC.overwrite_partitions(totals, f"{root}/monthly", INC.PART)

    return handle


def run_ledger_stream(spark: SparkSession, source: str, root: str, table: str | None = "txn_lines",
                      max_files_per_trigger: int | None = None, with_monthly: bool = False) -> None:
    """Run the ledger stream over whatever is available, then stop.  Calling
    it again with the same ``root`` resumes from the checkpoint."""
    stream = file_stream(spark, source, table, max_files_per_trigger)
    run_available(stream, ledger_batch_handler(root, with_monthly), f"{root}/checkpoint")


def ledger_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Maintain the ledger continuously from the line feed; returns the
    ledger after all available lines are processed."""
    out = root or fresh_folder(spark, "ledger-stream")
    run_ledger_stream(spark, tables_dir, out)
    return INC.read_ledger(spark, f"{out}/ledger")


def monthly_net_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep per-account monthly totals current as lines stream in; late
    lines count in their posting month."""
    out = root or fresh_folder(spark, "monthly-stream")
    run_ledger_stream(spark, tables_dir, out, with_monthly=True)
    return read_written(spark, f"{out}/monthly", f"{MONTHLY_DDL}, {INC.PART_DDL}").select(*MONTHLY_COLUMNS)


# After the whole feed has arrived the monthly totals equal the batch
# per-account monthly summary.
MONTHLY_NET_STREAM_SQL = MONTHLY_SUMMARY_BY_ACCOUNT_SQL

# After the whole feed has arrived the ledger equals the batch ledger, with
# row_seq taken from the line id.
LEDGER_STREAM_SQL = LEDGER_UPSERT_SQL
