"""Incremental jobs: bring the ledger and the search index up to a cutoff.

``upsert_ledger`` applies the lines that arrived since the last applied
cutoff (``ingested_at`` in (previous, cutoff]) and replaces only the ledger
partitions they touch; ``upsert_index`` then refreshes the index partitions
touched by lines or vectors since the index's own previous cutoff.  The
applied cutoffs are kept in ``<table>/_cutoffs``; re-running with the same
cutoff changes nothing, and a job that stopped between the two steps catches
up on its next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.operators import incremental as INC
from txnspark.operators.ledger import LEDGER_DDL
from txnspark.plans.search import DOCS_CTE, INDEX_COLUMNS, INDEX_CTE, INDEX_DDL, document, record_columns
from txnspark.plans.sql import with_ledger
from txnspark.session import fresh_folder, path_exists
from txnspark.sources import tables, versions
from txnspark.sources.sinks import append_table, read_written


def last_cutoff(spark, path: str):
    if not path_exists(spark, f"{path}/_cutoffs"):
        return None
    return spark.read.parquet(f"{path}/_cutoffs").agg(F.max("cutoff").alias("c")).first()["c"]


def record_cutoff(spark, path: str, cutoff) -> None:
    append_table(spark.createDataFrame([(cutoff,)], "cutoff timestamp_ntz"), f"{path}/_cutoffs")


def _window(col: str, prev, cutoff):
    c = F.col(col) <= F.lit(cutoff).cast("timestamp_ntz")
    return c if prev is None else c & (F.col(col) > F.lit(prev).cast("timestamp_ntz"))


def upsert_ledger(lines: DataFrame, table_path: str, cutoff) -> None:
    """Apply lines with ``ingested_at <= cutoff`` not applied yet."""
    spark = lines.sparkSession
    table_path = versions.current(spark, table_path)
    prev = last_cutoff(spark, table_path)
    delta = lines.where(_window("ingested_at", prev, cutoff))
    tag = f"upsert-{_tag(cutoff)}"
    parts = INC.stage_lines(delta, f"{table_path}/_raw", tag)
    if not parts.isEmpty():
        INC.rebuild_ledger_partitions(spark, f"{table_path}/_raw", table_path, parts)
    if prev is None or cutoff > prev:
        record_cutoff(spark, table_path, cutoff)


def touched_since(spark, table_path: str, prev) -> DataFrame:
    """(month, bucket) pairs of the ledger that lines applied after ``prev`` touched.

    The raw store's folders name the batch, in the order of the cutoffs, so only
    folder names are compared.
    """
    raw = read_written(spark, f"{table_path}/_raw", f"line_id bigint, {INC.PART_DDL}, batch string")
    return INC.touched(raw if prev is None else raw.where(F.col("batch") > f"upsert-{_tag(prev)}"))


def _tag(cutoff) -> str:
    return str(cutoff).replace(" ", "T").replace(":", "")


def _default_cutoffs(lines: DataFrame) -> list:
    """Three cutoffs spread over the arrival times, the last being the final
    arrival, so a run exercises incremental application."""
    r = lines.agg(F.min("ingested_at").alias("a"), F.max("ingested_at").alias("b")).first()
    if r["a"] is None:
        return []
    a, b = r["a"], r["b"]
    step = (b - a) / 3
    return [a + step, a + 2 * step, b]


def ledger_upsert(spark: SparkSession, tables_dir: str, cutoffs: list | None = None,
                  table_path: str | None = None) -> DataFrame:
    """Build the ledger incrementally through a sequence of cutoffs (by
    default three spread over the arrival times, ending at the last) and
    return the resulting table."""
    path = table_path or fresh_folder(spark, "ledger-upsert")
    lines = tables.txn_lines(spark, tables_dir)
    for c in cutoffs or _default_cutoffs(lines):
        upsert_ledger(lines, path, c)
    return INC.read_ledger(spark, path)


def upsert_index(ledger_path: str, vectors: DataFrame, index_path: str, cutoff) -> None:
    """Refresh the index partitions that ledger changes or vectors touched
    since the cutoff that the index was last brought to."""
    spark = vectors.sparkSession
    ledger_path = versions.current(spark, ledger_path)
    prev = last_cutoff(spark, index_path)
    usable = vectors.where(F.col("embedding").isNotNull() & (F.col("embedded_at") <= F.lit(cutoff).cast("timestamp_ntz")))
    fresh = usable.where(_window("embedded_at", prev, cutoff)).select("line_id")
    ledger_all = read_written(spark, ledger_path, f"{LEDGER_DDL}, {INC.PART_DDL}")
    by_vector = ledger_all.join(fresh, "line_id", "left_semi").select(*INC.PART).distinct()
    parts = touched_since(spark, ledger_path, prev).unionByName(by_vector).distinct().checkpoint(eager=True)
    if not parts.isEmpty():
        t = INC.read_partitions(spark, ledger_path, parts)
        rows = t.select(*record_columns(), document(t).alias("document"), *INC.PART)
        idx = rows.join(usable.select("line_id", "embedding", "encoder"), "line_id")
        # A touched partition can lose all its rows (a line replaced by a
        # copy without a vector), so each one also gets an empty marker row
        # that readers skip; otherwise the stale partition would survive.
        marker = parts.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                for f in idx.select(*INDEX_COLUMNS).schema.fields], *INC.PART)
        INC.overwrite_partitions(idx.select(*INDEX_COLUMNS, *INC.PART).unionByName(marker),
                                 index_path, INC.PART)
    if prev is None or cutoff > prev:
        record_cutoff(spark, index_path, cutoff)


def read_upserted_index(spark, index_path: str) -> DataFrame:
    return read_written(spark, index_path, f"{INDEX_DDL}, {INC.PART_DDL}") \
        .where(F.col("line_id").isNotNull()).select(*INDEX_COLUMNS)


def index_upsert(spark: SparkSession, tables_dir: str, cutoffs: list | None = None,
                 out_path: str | None = None) -> DataFrame:
    """Keep a search index current through a sequence of cutoffs without
    full rebuilds; returns the index after the last one."""
    root = out_path or fresh_folder(spark, "index-upsert")
    lines = tables.txn_lines(spark, tables_dir)
    vectors = tables.txn_vectors(spark, tables_dir)
    for c in cutoffs or _default_cutoffs(lines):
        upsert_ledger(lines, f"{root}/ledger", c)
        upsert_index(f"{root}/ledger", vectors, f"{root}/index", c)
    return read_upserted_index(spark, f"{root}/index")


# After the last cutoff the ledger equals the batch ledger, with this
# library's stable ids: row_seq is the line id.
LEDGER_UPSERT_SQL = with_ledger("""
SELECT line_id, line_id AS row_seq, 'tx_' || CAST(line_id AS VARCHAR) AS tx_id, account_id, date,
       description, amount, source_file, month, year, day_of_week, is_weekend, transaction_type
FROM ledger""")

# The index after the last cutoff: the batch index with the same stable ids.
INDEX_UPSERT_SQL = with_ledger("""
SELECT 'tx_' || CAST(i.line_id AS VARCHAR) AS tx_id, i.line_id, d.document, i.embedding, i.encoder,
       i.date, i.description, i.amount, i.month, i.year, i.transaction_type, i.source_file,
       i.day_of_week, i.is_weekend
FROM idx i JOIN docs d USING (tx_id)""", INDEX_CTE, DOCS_CTE)
