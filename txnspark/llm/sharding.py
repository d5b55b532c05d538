"""Shuffle documents into shards by a keyed permutation of their row numbers.

A Feistel network permutes the numbers 0 to rows - 1.  The network works on
pairs (a, b) with ``a < height`` and ``b < width``, where height * width is
barely more than the number of rows; a result beyond the last row is put
through the network again until it falls inside (cycle walking).  The position
alone gives shard and slot, and the inverse network tells which row sits at a
given shard and slot, so neither needs a stored shuffle order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.words import documents
from txnspark.operators.sequence import number_rows

ROUNDS = 6
#: Repeats of the network for results beyond the last row.  At most 2 in
#: sqrt(rows) results need one, so this many in a row don't occur.
WALKS = 64


def _sides(rows: int) -> tuple[int, int]:
    height = max(1, math.isqrt(rows))
    return height, -(-rows // height)


def _network(x: Column, rows: int, seed: int, forward: bool) -> Column:
    height, width = _sides(rows)
    a, b = F.floor(x / F.lit(width)).cast("long"), F.pmod(x, F.lit(width))
    sign = 1 if forward else -1
    for i in range(ROUNDS) if forward else reversed(range(ROUNDS)):
        if i % 2 == 0:
            a = F.pmod(a + sign * F.pmod(F.xxhash64(b, F.lit(seed), F.lit(i)), F.lit(height)), F.lit(height))
        else:
            b = F.pmod(b + sign * F.pmod(F.xxhash64(a, F.lit(seed), F.lit(i)), F.lit(width)), F.lit(width))
    return a * F.lit(width) + b


def permute(x: Column, rows: int, seed: int = 0, forward: bool = True) -> Column:
    """Where row ``x`` goes in the shuffled order, or with ``forward=False`` which row is at ``x``."""
    first = _network(x.cast("long"), rows, seed, forward)
    if math.prod(_sides(rows)) == rows:
        return first
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)), first,
        lambda at, _: F.when(at < rows, at).otherwise(_network(at, rows, seed, forward)))


def shard_rows(numbered: DataFrame, rows: int, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that ``row`` numbers from 0.

    Row counts of shards differ by one at most, and the slots of a shard have no gap.
    """
    position = numbered.withColumn("position", permute(F.col("row"), rows, seed))
    return (position.withColumn("shard", F.pmod("position", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("position") / shards).cast("long")).drop("position"))


def row_at(shard: Column, slot: Column, rows: int, shards: int, seed: int = 0) -> Column:
    """The number of the row that ``shard_rows`` puts at this shard and slot."""
    return permute(slot.cast("long") * shards + shard, rows, seed, forward=False)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40, seed: int = 0) -> DataFrame:
    """Deal all documents into shards of equal row counts, in a reproducible random order.

    Rows are numbered by ``doc_id``, then size and checksum, so the result doesn't
    depend on files or partitions.  A null text has no bytes; a null ``doc_id`` comes
    first.  Adding a shard moves most rows, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents(spark, tables_dir).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"))
    order = [F.col(c).asc_nulls_first() for c in ("doc_id", "size", "text_crc32")]
    numbered = number_rows(narrow, order, name="row")
    rows = numbered.count()
    return shard_rows(numbered, max(rows, 1), shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
