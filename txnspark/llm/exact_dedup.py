"""Exact de-duplication of whole texts.

Partitions exchange compressed fingerprint lists (see ``exchange``) and learn
which fingerprints repeat.  Only the texts behind those leave their task: they
are grouped by their full bytes, so a hash collision can't join two texts.
Copies are counted before the shuffle, so a text that makes up a third of the
corpus arrives as one row per task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.exchange import SLOT_BITS, repeated
from txnspark.llm.words import documents, id_and_text, map_texts, small_batches
from txnspark.session import ship_package


def _digests(texts: list[bytes]) -> list[bytes]:
    return [hashlib.sha256(t.lower()).digest() for t in texts]


def _heads(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)


def exact_copies(docs: DataFrame, slot_bits: int = SLOT_BITS) -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty.  Of equal texts the largest ``doc_id`` stays.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``.  Rows that repeat a
    ``doc_id`` share one decision.  A null ``doc_id`` stays only where no copy has
    an id.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    slots = repeated(id_and_text(docs), lambda b: _heads(_digests(b.column(1).to_pylist())), slot_bits)

    def mark(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        digests = _digests(texts)
        suspect = slots.test(_heads(digests)) if digests else []
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([d.hex() for d in digests], pa.string()),
             pa.array([t.lower() if s else None for t, s in zip(texts, suspect)], pa.binary())],
            ["doc_id", "text_sha256", "body"])

    marked = map_texts(docs, mark, "doc_id long, text_sha256 string, body binary")
    groups = (marked.where("body is not null").groupBy("text_sha256", "body")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .drop("body"))
    return (marked.drop("body").join(groups, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
                    "text_sha256"))


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for every document whether it stays or is a copy of one that does."""
    return exact_copies(documents(spark, tables_dir))
