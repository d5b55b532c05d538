"""Search outputs: CSV export, summary export, search history and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnspark.functions.money import MONEY, TOTAL, dollars
from txnspark.plans import search as S
from txnspark.session import fresh_folder
from txnspark.sources import tables
from txnspark.sources.sinks import read_written, write_table

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}

HIT_TYPES = {
    "question_id": "bigint", "rank": "int", "tx_id": "string", "date": "date",
    "description": "string", "amount": MONEY, "month": "string", "year": "int",
    "transaction_type": "string", "source_file": "string", "day_of_week": "string",
    "is_weekend": "boolean", "similarity_score": "double",
}


def write_hits_csv(hits: DataFrame, path: str) -> None:
    """Hits as CSV with a header row and no index column.  Dates are
    ``yyyy-MM-dd``, amounts carry two decimals, flags read ``true``/``false``;
    fields holding separators, quotes or line breaks are quoted."""
    text = hits.select(
        *[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "date"
          else F.col(c).cast("string").alias(c) for c in S.HIT_COLUMNS])
    text.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_hits_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported hits folder back, all text, then typed."""
    raw = spark.read.options(**CSV_OPTIONS).schema(
        ", ".join(f"`{c}` string" for c in S.HIT_COLUMNS)).csv(path)
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in HIT_TYPES.items()])


def export_hits_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every question's hits as CSV and return the rows read back."""
    path = out_path or fresh_folder(spark, "hits-csv")
    write_hits_csv(S.semantic_search(spark, tables_dir), path)
    return read_hits_csv(spark, path)


EXPORT_HITS_CSV_SQL = S.SEMANTIC_SEARCH_SQL


def summary_table(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question with hits: the text, count, total, mean and when asked."""
    s = S.hit_summary_of(hits)
    return s.join(questions.select("question_id", F.col("text").alias("query"),
                                   F.col("asked_at").alias("searched_at")), "question_id") \
        .select("question_id", "query", "hits", "total_amount", "mean_amount", "searched_at")


def export_with_summary(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the hits as CSV and a per-question summary beside them; return the
    summary."""
    path = out_path or fresh_folder(spark, "search-export")
    write_hits_csv(S.semantic_search(spark, tables_dir), f"{path}/hits")
    hits = read_hits_csv(spark, f"{path}/hits")
    summary = summary_table(hits, tables.questions(spark, tables_dir))
    write_table(summary, f"{path}/summary")
    return spark.read.parquet(f"{path}/summary")


EXPORT_WITH_SUMMARY_SQL = S.HITS_CTE_SQL + """
SELECT s.question_id, q.text AS query, s.hits, s.total_amount, s.mean_amount, q.asked_at AS searched_at
FROM (SELECT question_id, count(*) AS hits, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
             avg(amount)::DOUBLE AS mean_amount FROM hits GROUP BY question_id) s
JOIN questions q USING (question_id)"""


LOG_DDL = "question_id bigint, query string, hits bigint, searched_at timestamp_ntz"


def log_rows(hits: DataFrame, questions: DataFrame) -> DataFrame:
    counts = hits.groupBy("question_id").agg(F.count(F.lit(1)).alias("hits"))
    return counts.join(questions.select("question_id", F.col("text").alias("query"),
                                        F.col("asked_at").alias("searched_at")), "question_id") \
        .select("question_id", "query", "hits", "searched_at")


def append_search_log(hits: DataFrame, questions: DataFrame, history_path: str) -> DataFrame:
    """Append one row per question with hits to the history table at
    ``history_path``; earlier rows are never rewritten.  Each run's rows
    carry a run id, and the rows this run appended are returned."""
    run_id = uuid.uuid4().hex
    rows = log_rows(hits, questions).withColumn("run_id", F.lit(run_id))
    rows.write.mode("append").partitionBy("run_id").parquet(history_path)
    appended = read_written(hits.sparkSession, f"{history_path}/run_id={run_id}", LOG_DDL)
    return appended.select("question_id", "query", "hits", "searched_at")


def search_log(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Answer the questions and append them, with hit counts, to the search
    history; return the rows this run appended."""
    path = history_path or fresh_folder(spark, "search-history")
    hits = S.semantic_search(spark, tables_dir)
    return append_search_log(hits, tables.questions(spark, tables_dir), path)


SEARCH_LOG_SQL = S.HITS_CTE_SQL + """
SELECT s.question_id, q.text AS query, s.hits, q.asked_at AS searched_at
FROM (SELECT question_id, count(*) AS hits FROM hits GROUP BY question_id) s
JOIN questions q USING (question_id)"""


def report_lines(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """One Markdown report per question with hits: summary, credit and debit
    breakdown, and the five hits with the largest signed amount."""
    summary = S.hit_summary_of(hits)
    breakdown = S.hit_breakdown_of(hits)
    top = S.top_hits_of(hits)
    top_lines = top.select(
        "question_id", "position",
        F.concat(F.col("position").cast("string"), F.lit(". "), F.date_format("date", "yyyy-MM-dd"),
                 F.lit(" | "), F.coalesce("description", F.lit("")), F.lit(" | "),
                 dollars("amount")).alias("line"))
    top_block = top_lines.groupBy("question_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))),
                                 lambda s: s["line"]), "\n").alias("top"))
    q = questions.select("question_id", F.col("text").alias("query"))
    body = summary.join(breakdown, "question_id").join(top_block, "question_id").join(q, "question_id")
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# Search report: "), F.coalesce("query", F.lit(""))),
        F.lit(""),
        F.lit("## Summary"),
        F.concat(F.lit("- Results: "), F.col("hits").cast("string")),
        F.concat(F.lit("- Total amount: "), dollars("total_amount")),
        F.concat(F.lit("- Average amount: "), F.format_number("mean_amount", 2)),
        F.concat(F.lit("- Date range: "), F.date_format("first_date", "yyyy-MM-dd"), F.lit(" to "),
                 F.date_format("last_date", "yyyy-MM-dd")),
        F.lit(""),
        F.lit("## Breakdown"),
        F.concat(F.lit("- Credits: "), F.col("credits").cast("string"), F.lit(" totalling "),
                 dollars("credit_total")),
        F.concat(F.lit("- Debits: "), F.col("debits").cast("string"), F.lit(" totalling "),
                 dollars("debit_total")),
        F.lit(""),
        F.lit("## Top transactions"),
        F.col("top"),
    )
    return body.select("question_id", report.alias("report"))


def search_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one Markdown report per question (a folder per question id) and
    return ``(question_id, report)``."""
    path = out_path or fresh_folder(spark, "search-reports")
    hits = S.semantic_search(spark, tables_dir)
    reports = report_lines(hits, tables.questions(spark, tables_dir))
    reports.write.mode("overwrite").partitionBy("question_id").text(path)
    return reports
