"""From delivered statement lines to the clean transaction ledger.

The ledger is the strict profile's transaction table: valid lines only,
repeated deliveries collapsed, text cleaned, calendar fields and a Credit or
Debit label added, and every row numbered in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnspark.functions.dates import calendar_columns
from txnspark.functions.text import clean_strict, keep_description, trim_ws
from txnspark.operators.sequence import number_rows

DEDUPE_KEY = ["account_id", "posted_at", "description", "amount"]

LEDGER_DDL = ("line_id bigint, row_seq bigint, tx_id string, account_id bigint, date timestamp_ntz, "
              "description string, amount decimal(18,2), source_file string, month string, year int, "
              "day_of_week string, is_weekend boolean, transaction_type string")

LEDGER_COLUMNS = [
    "line_id", "row_seq", "tx_id", "account_id", "date", "description", "amount",
    "source_file", "month", "year", "day_of_week", "is_weekend", "transaction_type",
]


def drop_invalid(lines: DataFrame) -> DataFrame:
    """Lines with a posting time and an amount; copies stay."""
    return lines.where(F.col("posted_at").isNotNull() & F.col("amount").isNotNull())


def drop_blank_description(lines: DataFrame) -> DataFrame:
    """Drop empty and white-space-only descriptions; missing ones stay."""
    return lines.where(keep_description("description"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """The ledger's row rules: a posting time, an amount, and a description
    that is missing or has visible text."""
    return lines.where(
        F.col("posted_at").isNotNull()
        & F.col("amount").isNotNull()
        & keep_description("description")
    )


def loaded_lines(lines: DataFrame) -> DataFrame:
    """The simple app's view of the feed: lines with a posting time and an
    amount, every copy kept, description trimmed (case kept)."""
    return drop_invalid(lines).withColumn("description", trim_ws("description"))


def dedupe(lines: DataFrame) -> DataFrame:
    """One row per (account, posting time, raw description, amount).

    The kept row is the one from the smallest ``source_file``, then the
    smallest ``line_id``; ``copies`` counts every input row of the key.  This
    is a plain grouped aggregate, so Spark pre-aggregates on the map side
    before the shuffle; null descriptions group together.
    """
    return (
        lines.groupBy(*DEDUPE_KEY)
        .agg(
            F.min(F.struct("source_file", "line_id")).alias("__kept"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select(*DEDUPE_KEY, F.col("__kept.line_id").alias("line_id"),
                F.col("__kept.source_file").alias("source_file"), "copies")
    )


def sequence_order():
    """posted_at, raw description (nulls first), amount, account_id."""
    return [
        F.col("posted_at").asc(),
        F.col("description").asc_nulls_first(),
        F.col("amount").asc(),
        F.col("account_id").asc(),
    ]


def sequence_by_date(kept: DataFrame) -> DataFrame:
    """Number de-duplicated lines from 0 by posting time, raw description
    (code-point order, nulls first), amount and account; add ``tx_id``."""
    numbered = number_rows(kept, sequence_order(), "row_seq")
    return numbered.withColumn("tx_id", F.concat(F.lit("tx_"), F.col("row_seq").cast("string")))


def enrich(kept: DataFrame) -> DataFrame:
    """Clean the text and add the calendar fields and the Credit/Debit label."""
    cal = calendar_columns("posted_at")
    return kept.select(
        "line_id", "row_seq", "tx_id", "account_id",
        F.col("posted_at").alias("date"),
        clean_strict("description").alias("description"),
        "amount", "source_file",
        cal["month"].alias("month"),
        cal["year"].alias("year"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        F.when(F.col("amount") > 0, "Credit").otherwise("Debit").alias("transaction_type"),
    )


def build_ledger(lines: DataFrame, sequenced: bool = True) -> DataFrame:
    """The clean transaction ledger from raw statement lines.

    ``sequenced=False`` leaves ``row_seq`` and ``tx_id`` null and skips the
    global date-order numbering (a range shuffle and a checkpoint); jobs that
    only aggregate or filter the ledger use it.
    """
    kept = dedupe(valid_lines(lines.select(
        "line_id", "account_id", "source_file", "posted_at", "description", "amount")))
    if sequenced:
        kept = sequence_by_date(kept)
    else:
        kept = kept.withColumn("row_seq", F.lit(None).cast("long")) \
            .withColumn("tx_id", F.lit(None).cast("string"))
    return enrich(kept).select(*LEDGER_COLUMNS)
