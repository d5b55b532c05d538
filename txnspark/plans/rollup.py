"""Daily totals for each account and category, kept current as lines arrive.

Figures for any period come from these totals, without reading the ledger again.  They are derived
from the ledger partitions that new lines touched, so a late line counts on the day it was posted
and a copy that replaces another line counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.functions.dates import preset_bounds
from txnspark.functions.money import TOTAL, exact_mean
from txnspark.functions.rules import DETAILED_RULES, categorize
from txnspark.operators import incremental as INC
from txnspark.operators.aggregates import overview
from txnspark.plans.sql import categorize_sql, with_ledger
from txnspark.plans.upsert import last_cutoff, record_cutoff, touched_since, upsert_ledger
from txnspark.session import fresh_folder
from txnspark.sources import tables, versions
from txnspark.sources.sinks import read_written

TOTALS_DDL = ("account_id bigint, day date, category string, transactions bigint, income decimal(28,2), "
              "expenses decimal(28,2)")
TOTALS_COLUMNS = ["account_id", "day", "category", "transactions", "income", "expenses"]


def daily_totals(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Count, income and expenses of ledger rows for each account, day and category, and the columns ``by``."""
    rows = ledger.select("account_id", F.to_date("date").alias("day"), categorize("description", "detailed").alias("category"),
                         "amount", *by)
    return overview(rows, ["account_id", "day", "category", *by]).select(*TOTALS_COLUMNS, *by)


def refresh_totals(spark: SparkSession, ledger_path: str, totals_path: str, cutoff) -> None:
    """Bring the totals up to a ledger that ``upsert_ledger`` has brought to ``cutoff``.

    The cutoff is noted last: a run that stopped before is made up for by the next one.
    """
    ledger_path, done = versions.current(spark, ledger_path), last_cutoff(spark, totals_path)
    parts = touched_since(spark, ledger_path, done).checkpoint()
    if not parts.isEmpty():
        INC.overwrite_partitions(daily_totals(INC.read_partitions(spark, ledger_path, parts), INC.PART), totals_path, INC.PART)
    if done is None or cutoff > done:
        record_cutoff(spark, totals_path, cutoff)


def period_from_totals(spark: SparkSession, totals_path: str, preset: str = "Last 90 Days", as_of=None) -> DataFrame:
    """The figures of ``period_overview``, from the daily totals alone.

    ``as_of`` defaults to the last day with transactions.
    """
    totals = read_written(spark, totals_path, f"{TOTALS_DDL}, {INC.PART_DDL}")
    last = totals.select(F.max("day")).scalar() if as_of is None else F.lit(str(as_of)).cast("date")
    start, end = preset_bounds(preset, last)
    if start is not None:
        # The months prune folders.
        totals = totals.where(F.col("day").between(start, end) & F.col("part_month").between(
            F.date_format(start, "yyyy-MM"), F.date_format(end, "yyyy-MM")))
    sums = totals.groupBy("account_id").agg(*[F.sum(c).cast(TOTAL).alias(c) for c in ("income", "expenses")],
                                            F.sum("transactions").alias("transactions"))
    net = sums.withColumn("net_amount", (F.col("income") - F.col("expenses")).cast(TOTAL))
    return net.select("account_id", "income", "expenses", "net_amount",
                      exact_mean("net_amount", "transactions").alias("mean_amount"), "transactions")


def daily_rollup(spark: SparkSession, tables_dir: str, cutoff=None, root: str | None = None) -> DataFrame:
    """Apply the lines that arrived up to ``cutoff`` (default: all) to the totals in ``<root>/daily``, and return these.

    ``<root>/ledger`` holds the transactions behind them.  Running again with the same cutoff changes nothing.
    """
    root, lines = root or fresh_folder(spark, "daily-rollup"), tables.txn_lines(spark, tables_dir)
    cutoff = cutoff or lines.agg(F.max("ingested_at")).first()[0]
    if cutoff is not None:
        upsert_ledger(lines, f"{root}/ledger", cutoff)
        refresh_totals(spark, f"{root}/ledger", f"{root}/daily", cutoff)
    return read_written(spark, f"{root}/daily", f"{TOTALS_DDL}, {INC.PART_DDL}").select(*TOTALS_COLUMNS)


DAILY_ROLLUP_SQL = with_ledger(f"""
SELECT account_id, date::DATE AS day, {categorize_sql('description', DETAILED_RULES)} AS category, count(*) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,2)) AS income,
       CAST(coalesce(sum(-amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) AS expenses
FROM ledger GROUP BY ALL""")
