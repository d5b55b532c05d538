"""Word and shingle hashes, and the document columns that every operator reads."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.session import ship_package, work_root

#: Texts that are worked on at a time, to bound the memory of a worker.
SLICE = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let the session hand Python at most ``SLICE`` rows at a time, as texts may be long."""
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= SLICE:
        spark.conf.set(_BATCH_ROWS, SLICE)


def map_texts(docs: DataFrame, rows: Callable[..., pa.RecordBatch], schema: str,
              more: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``rows(doc ids, UTF-8 texts, *more columns)`` to each Arrow batch of ``docs``.

    Only ``doc_id``, ``text`` and ``more`` are read; a null text arrives as empty.
    """
    ship_package(docs.sparkSession)
    work_root(docs.sparkSession)
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), SLICE):
                batch = whole.slice(at, SLICE)
                yield rows(batch.column(0), batch.column(1).to_pylist(), *batch.columns[2:])

    return id_and_text(docs, *more).mapInArrow(run, schema)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` as long and ``text`` as UTF-8 bytes, null texts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def fold(doc_id: str, folds: int) -> Column:
    """A fold from 0 to ``folds`` - 1 that depends on the document's id alone."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(folds)).cast("int")


class Memo(dict):
    """Results of ``make`` by argument; the last ``limit`` to twice as many are held.

    Words repeat, so most lookups are plain dictionary reads.  When the dictionary is full
    it becomes the old generation, from which whatever is asked for again moves back.
    """

    def __init__(self, make: Callable, limit: int = 200_000):
        super().__init__()
        self._make, self._limit, self._old = make, limit, {}

    def __missing__(self, key):
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        value = self._old.get(key)
        self[key] = value = self._make(key) if value is None else value
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of ``x``, ascending."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word; words are runs of anything but ASCII white space.

    ``bytes.lower`` folds A-Z alone, and ``bytes.split`` cuts at exactly the
    space and the characters 09 to 0D.
    """
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Hashes of the ``size``-word shingles of ``text``, in order, repeats included.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        total = total * _STEP + words[i:i + len(total)]
    return mix(total)
