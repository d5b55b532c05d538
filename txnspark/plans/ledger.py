"""Jobs over the statement-line feed that build and inspect the ledger.

The ledger (the strict transaction table) is the input of the dashboard and
search jobs: valid lines, repeated deliveries collapsed (earliest file
wins), description trimmed and upper-cased, calendar fields, a Credit/Debit
label, and a gap-free ``row_seq`` in date order with ``tx_id = 'tx_<row_seq>'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.functions.dates import calendar_columns
from txnspark.functions.text import clean_lenient, clean_strict
from txnspark.operators import ledger as L
from txnspark.plans.sql import LOADED_CTE, VISIBLE, trim_sql, upper_sql, with_ledger
from txnspark.session import fresh_folder
from txnspark.sources import tables
from txnspark.sources.sinks import read_written, write_partitioned


LEDGER_PATH_CONF = "spark.txnspark.ledgerPath"


def ledger_frame(spark: SparkSession, tables_dir: str, sequenced: bool = True) -> DataFrame:
    """The ledger every dashboard and search job starts from.

    When the session sets ``spark.txnspark.ledgerPath`` to a ledger written
    by :func:`standardize_feed_strict`, that table is read (with partition
    pruning on ``year``) instead of rebuilding the ledger from the feed, so
    a cluster builds it once per refresh.  Otherwise it is computed from
    ``txn_lines``; jobs that never show ``row_seq``/``tx_id`` pass
    ``sequenced=False`` and skip the date-order numbering.
    """
    written = spark.conf.get(LEDGER_PATH_CONF, None)
    if written:
        return read_written(spark, written, L.LEDGER_DDL).select(*L.LEDGER_COLUMNS)
    return L.build_ledger(tables.txn_lines(spark, tables_dir), sequenced)


def posting_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``date`` of every ledger row, copies included, so that its range costs no shuffle."""
    if spark.conf.get(LEDGER_PATH_CONF, None):
        return ledger_frame(spark, tables_dir).select("date")
    return L.valid_lines(tables.txn_lines(spark, tables_dir)).select(F.col("posted_at").alias("date"))


def loaded_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The simple app's loaded lines: valid time and amount, copies kept,
    description trimmed with case kept."""
    return L.loaded_lines(tables.txn_lines(spark, tables_dir))


def standardize_feed_strict(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Build the ledger and write it partitioned by year.

    ``out_path`` defaults to a new folder under the session's working root.
    The table is replaced in full, so re-running gives the same table.
    Returns the written table.
    """
    path = out_path or fresh_folder(spark, "ledger")
    # The date-order numbering already range-partitions the rows by posting
    # time, so each task holds one or two years and no further shuffle is needed.
    write_partitioned(ledger_frame(spark, tables_dir), path, "year", clustered=True)
    return read_written(spark, path, L.LEDGER_DDL).select(*L.LEDGER_COLUMNS)


STANDARDIZE_FEED_STRICT_SQL = with_ledger("SELECT * FROM ledger")


def drop_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines with a posting time and an amount; copies stay."""
    lines = tables.txn_lines(spark, tables_dir)
    return L.drop_invalid(lines).select(
        "line_id", "account_id", "source_file", "posted_at", "description", "amount")


DROP_INVALID_SQL = """
SELECT line_id, account_id, source_file, posted_at, description, amount
FROM txn_lines WHERE posted_at IS NOT NULL AND amount IS NOT NULL"""


def drop_blank_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement lines whose description is missing or has visible text."""
    lines = tables.txn_lines(spark, tables_dir)
    return L.drop_blank_description(lines).select(
        "line_id", "account_id", "posted_at", "description", "amount")


DROP_BLANK_DESCRIPTION_SQL = f"""
SELECT line_id, account_id, posted_at, description, amount FROM txn_lines
WHERE description IS NULL OR regexp_matches(description, '{VISIBLE}')"""


def dedupe_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (account, posting time, raw description, amount) among
    valid lines; the kept line is from the smallest file, then smallest id."""
    lines = tables.txn_lines(spark, tables_dir)
    return L.dedupe(L.valid_lines(lines)).select(
        "account_id", "posted_at", "description", "amount", "line_id", "source_file",
        "copies")


DEDUPE_LINES_SQL = with_ledger("""
SELECT v.account_id, v.posted_at, v.description, v.amount,
       k.line_id, k.source_file, count(*) AS copies
FROM valid v JOIN kept k
  ON v.account_id = k.account_id AND v.posted_at = k.posted_at
 AND v.description IS NOT DISTINCT FROM k.description AND v.amount = k.amount
GROUP BY ALL""")


def sequence_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's 0-based position in date order, and its ``tx_id``."""
    lines = tables.txn_lines(spark, tables_dir)
    kept = L.dedupe(L.valid_lines(lines))
    return L.sequence_by_date(kept).select("line_id", "row_seq", "tx_id")


SEQUENCE_BY_DATE_SQL = with_ledger("SELECT line_id, row_seq, tx_id FROM ledger")


def _one_per_line(df: DataFrame) -> DataFrame:
    # Rows that share a line_id are identical redeliveries.
    return df.dropDuplicates(["line_id"])


def calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, year, day name and weekend flag of every posted line."""
    lines = tables.txn_lines(spark, tables_dir).where(F.col("posted_at").isNotNull())
    cal = calendar_columns("posted_at")
    return _one_per_line(lines.select(
        "line_id", *[cal[k].alias(k) for k in ("month", "year", "day_of_week", "is_weekend")]))


CALENDAR_FIELDS_SQL = """
SELECT DISTINCT line_id, strftime(posted_at, '%Y-%m') AS month,
       CAST(year(posted_at) AS INTEGER) AS year, dayname(posted_at) AS day_of_week,
       isodow(posted_at) >= 6 AS is_weekend
FROM txn_lines WHERE posted_at IS NOT NULL"""


def type_credit_debit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit when money comes in, else Debit (zero is Debit)."""
    lines = tables.txn_lines(spark, tables_dir).where(F.col("amount").isNotNull())
    return _one_per_line(lines.select(
        "line_id", "amount",
        F.when(F.col("amount") > 0, "Credit").otherwise("Debit").alias("transaction_type")))


TYPE_CREDIT_DEBIT_SQL = """
SELECT DISTINCT line_id, amount,
       CASE WHEN amount > 0 THEN 'Credit' ELSE 'Debit' END AS transaction_type
FROM txn_lines WHERE amount IS NOT NULL"""


def income_expense_label(amount="amount"):
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > 0, "Income").when(a < 0, "Expense").otherwise("Zero")


def type_income_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, Expense or Zero by sign; a missing amount is Zero."""
    lines = tables.txn_lines(spark, tables_dir)
    return _one_per_line(lines.select(
        "line_id", "amount", income_expense_label().alias("transaction_type")))


TYPE_INCOME_EXPENSE_SQL = """
SELECT DISTINCT line_id, amount,
       CASE WHEN amount > 0 THEN 'Income' WHEN amount < 0 THEN 'Expense' ELSE 'Zero' END
         AS transaction_type
FROM txn_lines"""


def clean_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both profiles' cleaned description of every line."""
    lines = tables.txn_lines(spark, tables_dir)
    return _one_per_line(lines.select(
        "line_id",
        clean_lenient("description").alias("description_lenient"),
        clean_strict("description").alias("description_strict")))


CLEAN_DESCRIPTION_SQL = f"""
SELECT DISTINCT line_id, {trim_sql('description')} AS description_lenient,
       {upper_sql(trim_sql('description'))} AS description_strict
FROM txn_lines"""


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` ledger rows in sequence order."""
    if spark.conf.get(LEDGER_PATH_CONF, None):
        t = ledger_frame(spark, tables_dir).orderBy("row_seq").limit(n)
    else:
        # Only the first lines are numbered, not the whole ledger.
        kept = L.dedupe(L.valid_lines(tables.txn_lines(spark, tables_dir)))
        t = L.enrich(L.sequence_by_date(kept.orderBy(*L.sequence_order()).limit(n)))
    return t.orderBy("row_seq").select("row_seq", "tx_id", "date", "description", "amount")


PREVIEW_SQL = with_ledger(
    "SELECT row_seq, tx_id, date, description, amount FROM ledger ORDER BY row_seq LIMIT 10")
