"""Prepare a training corpus: from raw documents to token ids.

``run(spark, tables_dir)`` sends the ``documents`` table through ``STAGES``.  Each stage gets
what its predecessor kept, and its result is written before the next one reads it, so
a lost executor never repeats more than one stage.  All stages but the last return the
columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm import decontaminate, exact_dedup, ngram_join, quality
from txnspark.llm.exchange import without
from txnspark.llm.sentencepiece_codec import MODEL, Codec, decode_ids, encode_texts
from txnspark.llm.words import documents
from txnspark.session import fresh_folder, work_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rule ensemble scores below its threshold."""
    work_root(spark)
    measured = quality.with_statistics(docs).checkpoint()
    score = quality.fit_quality(spark, measured, sf_dir).score()
    return without(docs, measured.where(score < quality.THRESHOLD).select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_dedup.exact_copies(docs).where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    groups = ngram_join.jaccard_groups(docs, size=5, percent=80)
    return without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that give away an item of the benchmark."""
    leaks = decontaminate.leaked_items(docs, decontaminate.benchmark_items(spark, sf_dir))
    return without(docs, leaks.select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: each document's token ids and the text they decode to."""
    codec = Codec.load(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    # A stage for each step: in one stage, every task would keep two Python workers with the vocabulary.
    return decode_ids(encode_texts(docs, codec).checkpoint(), codec).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "text")


STAGES = [("quality", drop_low_quality), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies),
          ("decontaminate", drop_leaks), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Send the ``documents`` table through all stages."""
    docs, folder = documents(spark, sf_dir), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
