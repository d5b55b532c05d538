"""Continuous answering of questions against a fixed search index.

Each micro-batch of questions is answered exactly as the batch search does
and its hits and search-history rows are written under the batch's tag, so
a replayed batch replaces its own output and every question is answered
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.operators import incremental as INC
from txnspark.plans import reports as R
from txnspark.plans import search as S
from txnspark.session import fresh_folder
from txnspark.sources.sinks import read_written
from txnspark.streaming.runner import batch_tag, file_stream, run_available


def questions_batch_handler(index_path: str, root: str, amount_mode: str = "magnitude"):
    def handle(questions: DataFrame, batch_id: int) -> None:
        spark = questions.sparkSession
        tag = batch_tag(batch_id)
        questions = questions.checkpoint(eager=True)
        hits = S.semantic_hits(S.read_index(spark, index_path), questions, amount_mode) \
            .checkpoint(eager=True)
        INC.overwrite_partitions(hits.withColumn("batch", F.lit(tag)), f"{root}/hits", ["batch"])
        log = R.log_rows(hits, questions).withColumn("batch", F.lit(tag))
        INC.overwrite_partitions(log, f"{root}/search_log", ["batch"])

    return handle


def run_questions_stream(spark: SparkSession, source: str, index_path: str, root: str,
                         table: str | None = "questions", max_files_per_trigger: int | None = None) -> None:
    stream = file_stream(spark, source, table, max_files_per_trigger)
    run_available(stream, questions_batch_handler(index_path, root), f"{root}/checkpoint")


def answer_questions_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build the index, then answer questions as they arrive; returns all
    hits after the available questions are processed."""
    out = root or fresh_folder(spark, "questions-stream")
    S.build_search_index(spark, tables_dir, f"{out}/index")
    run_questions_stream(spark, tables_dir, f"{out}/index", out)
    return read_written(spark, f"{out}/hits", f"{S.HITS_DDL}, batch string").select(*S.HIT_COLUMNS)


# After all questions have arrived the hits equal the batch search's hits.
ANSWER_QUESTIONS_STREAM_SQL = S.SEMANTIC_SEARCH_SQL
