"""Upserts and streams end equal to the batch jobs, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import sqlcheck
from txnspark.plans import upsert as U
from txnspark.sources import tables

DROP = ("row_seq", "tx_id")


def same_rows(a, b, drop=DROP):
    cols = [c for c in a.columns if c not in drop]
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and \
        b.select(cols).exceptAll(a.select(cols)).count() == 0


def split_into_files(df, order_col, n):
    out = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    df.repartitionByRange(n, order_col).sortWithinPartitions(order_col).write.parquet(out + "/all")
    return out + "/all"


def test_question_stream_in_several_batches_equals_batch_search(spark):
    from txnspark.plans import search as S
    from txnspark.streaming import questions as SQ

    d = sqlcheck.data_dir("sf0.01")
    source = split_into_files(tables.questions(spark, d), "asked_at", 3)
    root = tempfile.mkdtemp(prefix="q-stream-", dir="/tmp")
    S.build_search_index(spark, d, f"{root}/index")
    SQ.run_questions_stream(spark, source, f"{root}/index", root, table=None, max_files_per_trigger=1)
    SQ.run_questions_stream(spark, source, f"{root}/index", root, table=None, max_files_per_trigger=1)
    got = spark.read.parquet(f"{root}/hits").select(*S.HIT_COLUMNS)
    assert same_rows(got, S.semantic_search(spark, d), ())
    log = spark.read.parquet(f"{root}/search_log")
    assert log.count() == got.select("question_id").distinct().count()


def test_index_catches_up_after_a_stop_between_its_steps(spark, tmp_path):
    """A line replaced by a copy from a smaller file leaves the index, even if the job stopped in between."""
    from pyspark.sql import types as T

    lines = spark.createDataFrame(
        [(1, 5, "b.csv", "2024-01-02", "coffee", "3.50", "2024-02-01"), (2, 5, "b.csv", "2024-01-03", "tea", "2.50", "2024-02-01"),
         (9, 5, "a.csv", "2024-01-02", "coffee", "3.50", "2024-03-01")],
        "line_id long, account_id long, source_file string, posted_at string, description string, amount string, "
        "ingested_at string").withColumns({
            "posted_at": F.col("posted_at").cast("timestamp_ntz"), "amount": F.col("amount").cast("decimal(18,2)"),
            "ingested_at": F.col("ingested_at").cast("timestamp_ntz")})
    vectors = spark.createDataFrame([(1, [1.0]), (9, [1.0])], T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType()))])).select(
        "*", F.lit("e").alias("encoder"), F.lit("2024-01-05").cast("timestamp_ntz").alias("embedded_at"))
    ledger, index = str(tmp_path / "ledger"), str(tmp_path / "index")
    first, second = [r[0] for r in lines.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    U.upsert_ledger(lines, ledger, first)
    U.upsert_index(ledger, vectors, index, first)
    U.upsert_ledger(lines, ledger, second)  # The job stops here and is run again.
    U.upsert_ledger(lines, ledger, second)
    U.upsert_index(ledger, vectors, index, second)
    assert [r.line_id for r in U.read_upserted_index(spark, index).collect()] == [9]


def parquet_files(path) -> int:
    return sum(f.endswith(".parquet") for _, _, names in os.walk(path) for f in names)


def few_lines(spark):
    """Two lines of one account and month that arrive on two days."""
    return spark.sql("""
        SELECT line_id, 5L AS account_id, 'a.csv' AS source_file, TIMESTAMP_NTZ '2024-01-02' AS posted_at, description,
               CAST(3.50 AS DECIMAL(18,2)) AS amount, CAST(arrived AS TIMESTAMP_NTZ) AS ingested_at
        FROM VALUES (1L, 'coffee', '2024-02-01'), (2L, 'tea', '2024-03-01') AS t(line_id, description, arrived)""")
