"""Compress vectors to one byte for each part, with exact whole-number distances.

Components become whole numbers, and vectors are cut into equal parts.  Each part position
has a codebook that k-means rounds improve.  Whole numbers repeat, so the distances of a
part are read from tables: for each dimension, the squared differences of every
value that occurs to all entries are worked out once, and a part's distances are sums of table
rows.  Vectors never leave their task; only sums for each entry do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from txnspark.session import ship_package, work_root

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors whose distances are summed at a time.
SLICE = 2048


def usable(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """The rows whose vector has only finite components and can be cut into ``parts``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(finite & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))


def whole_numbers(x: np.ndarray, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` for vectors of ``width`` components.

    Huge components are held at a bound beyond which squared distances would leave 64 bits:
    at 64 components, from 131,072 on.
    """
    bound = 2.0 ** ((62 - (width - 1).bit_length()) // 2 - 1)
    return np.clip(np.floor(x.astype(np.float64) * SCALE), -bound, bound).astype(np.int64)


def nearest_entries(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``values``, the index of the nearest row of ``book``, and its squared distance.

    Of equally near entries the first is taken.
    """
    span = int(max(values.max(), book.max()) - min(values.min(), book.min()))
    kind = np.int32 if span * span * values.shape[1] < 2**31 else np.int64
    sums = np.zeros((len(values), len(book)), kind)
    for column, entries in zip(values.T, book.T):
        known, codes = np.unique(column, return_inverse=True)
        sums += ((known[:, None] - entries) ** 2).astype(kind)[codes]
    best = sums.argmin(1)
    return best, sums[np.arange(len(sums)), best].astype(np.int64)


def _slices(batch: pa.RecordBatch, at: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of a batch, each with the whole numbers of its vectors, which are in column ``at``."""
    for start in range(0, len(batch), SLICE):
        rows = batch.slice(start, SLICE)
        flat = rows.column(at).flatten().to_numpy(zero_copy_only=False)
        yield rows, whole_numbers(flat, width).reshape(-1, width)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array by part, entry and position, learned from all rows.

    They start as the parts of the vectors with the smallest ``vec_id``.  Each round assigns every part
    and moves each entry to the mean of its parts, rounded down; an entry without parts stays.
    The first vector sets the length; rows with another one are passed over, as are those that
    ``usable`` drops.  Without rows the codebooks are empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = usable(vectors, parts)
    first = [r.embedding for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
             .select("embedding").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    start = whole_numbers(np.array([v for v in first if len(v) == width], np.float32), width)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).swapaxes(0, 1))
    rows = kept.where(F.size("embedding") == width).select("embedding")
    for _ in range(rounds):
        for r in _entry_sums(rows, books).collect():  # a row for each entry at most
            books[r.part, r.entry] = np.array(r[3:]) // r.n
    return books


def _entry_sums(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``part, entry, n`` and the sum of each component over the parts nearest to each entry."""
    parts, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, values in _slices(batch, 0, parts * size):
                for p, own in enumerate(np.split(values, parts, axis=1)):
                    best, _ = nearest_entries(own, books[p])
                    np.add.at(sums[p], best, own)
                    counts[p] += np.bincount(best, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    found = rows.mapInArrow(add, "part int, entry int, n long, sums array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]) for i in range(size)))


def encode_vectors(vectors: DataFrame, books: np.ndarray, *more: str) -> DataFrame:
    """``vec_id, code, error`` of every usable row, and the columns ``more``.

    ``code`` has two hex digits for each part, the index of its nearest entry; ``error`` is the squared
    distance to the entries.  Repeated rows and null ids are kept.
    """
    ship_package(vectors.sparkSession)
    parts, _, size = books.shape
    rows = usable(vectors, parts).where(F.size("embedding") == parts * size).select("embedding", "vec_id", *more)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rest, values in _slices(batch, 0, parts * size):
                found = [nearest_entries(own, book) for own, book in zip(np.split(values, parts, axis=1), books)]
                text = np.stack([best for best, _ in found], 1).astype(np.uint8).tobytes().hex()
                codes = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns[1:], pa.array(codes, pa.string()), pa.array(sum(error for _, error in found))],
                    [*rest.schema.names[1:], "code", "error"])

    schema = StructType([*rows.schema.fields[1:], StructField("code", StringType()), StructField("error", LongType())])
    return rows.mapInArrow(encode, schema)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the ``embeddings`` table, with the error of each row and of all rows with its label."""
    work_root(spark)
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, books, "label").checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
