"""Show how text filters interact: what each removes, alone and after others.

Filters overlap, so what one of them removes depends on those before it.  Each document is
reduced to the set of filters it fails, and only counts of these sets are gathered.  From them
follows how many documents each coalition of filters removes.  Every figure of every
order is a difference of such numbers.  A filter's fair share of all removals, its Shapley value,
is the exact solution of a weighted least squares problem over the coalitions.
"""

from __future__ import annotations

import hashlib
import re
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.words import documents, map_texts
from txnspark.session import work_root

#: Too few words, too few different words, too many capitals, odd characters, copy of another document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITALS, CONTINUATION = bytes(range(65, 91)), bytes(range(0x80, 0xC0))
_odd_character = re.compile(rb"[#$%&*|]").search


def text_failures(text: bytes) -> int:
    """The filters that a text fails by itself, as bits: the first filter is bit 0."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * characters) << 2 | (_odd_character(text) is not None) << 3)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, documents, good, toxic``: how many documents of each language fail which filters.

    Null texts and languages count as empty.  A document is a copy if one with a smaller
    ``doc_id`` has the same text, in any language.  Rows without an id come last; of rows that are
    equal in id and text, all but one are copies.  ``labels`` may miss documents or repeat them.
    """
    work_root(docs.sparkSession)

    def measure(ids: pa.Array, texts: list[bytes], parts: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, parts, pa.array(map(text_failures, texts), pa.int32()),
             pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in texts], pa.binary())],
            ["doc_id", "part", "fails", "text_id"])

    read = docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    measured = map_texts(read, measure, "doc_id long, part string, fails int, text_id binary", ("part",))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = measured.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()

    # All rows count as copies first; then the first row of each text is moved to where it belongs.
    figures = ["part", "fails", "good", "toxic"]
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", *figures)
    first = rows.groupBy("text_id").agg(F.min(order).alias("first")).select("first.*")
    moves = F.explode(F.array(F.struct(F.lit(-1).alias("n"), F.lit(COPY).alias("copy")),
                              F.struct(F.lit(1).alias("n"), F.lit(0).alias("copy")))).alias("move")
    counted = rows.select(*figures, F.lit(1).alias("n"), F.lit(COPY).alias("copy")).union(
        first.select(*figures, moves).select(*figures, "move.*"))
    return (counted.groupBy("part", F.col("fails").bitwiseOR(F.col("copy")).alias("fails"))
            .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def shapley_values(worth: list[int]) -> list[Fraction]:
    """Each player's fair share of ``worth``, which lists what every coalition (a bit mask) is worth.

    The shares are the additive model that fits the coalitions best, weighted by the Shapley kernel,
    among those that add up to the worth of all players.
    """
    n = (len(worth) - 1).bit_length()
    # Normal equations, then the constraint with its multiplier; the last column is the right-hand side.
    rows = [[Fraction(0)] * n + [Fraction(1), Fraction(0)] for _ in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(worth[-1])])
    for coalition in range(1, len(worth) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * worth[coalition]
    for i in range(n + 1):
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows[:n]]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """One row for each order of the filters and step, from one part's ``failure_counts``."""
    full = (1 << len(FILTERS)) - 1
    removed, good, toxic = ([int(counts.loc[(counts.fails & c) > 0, column].sum()) for c in range(full + 1)]
                            for column in ("documents", "good", "toxic"))
    total, orders = int(counts.documents.sum()), factorial(len(FILTERS))
    shares = [int(share * orders) for share in shapley_values(removed)]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            here = removed[after] - removed[before]
            rows.append((counts.part.iloc[0], "".join(FILTERS[i] for i in order), step, total - removed[after], here,
                         removed[1 << f] - here, removed[full] - removed[full ^ 1 << f],
                         good[after] - good[before], toxic[after] - toxic[before], shares[f]))
            before = after
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                       "good_lost", "toxic_lost", "shapley"])


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes at each step of every order, by language, over the ``documents`` table.

    ``shapley`` is the filter's fair share times the number of orders.
    """
    counts = failure_counts(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return counts.groupBy("part").applyInPandas(
        audit_part, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                    "unique_fails long, good_lost long, toxic_lost long, shapley long")
