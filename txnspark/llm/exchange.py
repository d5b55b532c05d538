"""Find repeated fingerprints by exchanging sorted, Golomb-coded hash lists.

Every task sorts the fingerprints of its rows and sends each owner (one range
of fingerprint values per shuffle partition) its part of the list as one
Golomb-Rice coded blob.  An owner merges its lists and answers with the
fingerprints that occur more than once.  The answer is a bitmap of
``2**slot_bits`` slots, so its size is fixed by a parameter and never grows with
the data; a fingerprint whose slot is set is a suspect that the caller verifies.
On more repeated values than the bitmap has room for, more rows become suspects
and have to be verified, but none is ever missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnspark.llm.words import distinct, mix
from txnspark.session import ship_package

#: Bits of a fingerprint that are exchanged.  Equal prefixes make suspects only.
WIDTH = 48
#: Slots of the bitmap: 2**27 take 16 MB.
SLOT_BITS = 27
#: Fingerprints that a task holds before it sends them.
BUFFER = 1_000_000


def golomb_encode(values: np.ndarray) -> bytes:
    """Code ascending non-negative integers by their gaps.

    Quotients are stored in unary, then remainders: whole bytes first, then the
    bits that are left.  Splitting the streams lets numpy code all gaps at once.
    """
    n = len(values)
    if not n:
        return b""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    shift = max(0, int(values[-1]) // n).bit_length()
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = gaps & np.uint64((1 << shift) - 1)
    whole, bits = divmod(shift, 8)
    low = rest.astype("<u8").view(np.uint8).reshape(n, 8)[:, :whole]
    high = (rest >> np.uint64(8 * whole)).astype(np.uint8).reshape(n, 1)
    high = np.packbits(np.unpackbits(high, axis=1)[:, 8 - bits:])
    unary = np.packbits(unary)
    head = np.array([n, shift, len(unary)], "<i8").tobytes()
    return head + unary.tobytes() + low.tobytes() + high.tobytes()


def golomb_decode(blob: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    if not blob:
        return np.zeros(0, np.uint64)
    n, shift, size = np.frombuffer(blob, "<i8", 3).tolist()
    whole, bits = divmod(shift, 8)
    raw = np.frombuffer(blob, np.uint8, offset=24)
    ends = np.flatnonzero(np.unpackbits(raw[:size]))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(shift)
    low = np.zeros((n, 8), np.uint8)
    low[:, :whole] = raw[size:size + n * whole].reshape(n, whole)
    gaps += low.view("<u8").ravel()
    if bits:
        high = np.zeros((n, 8), np.uint8)
        high[:, 8 - bits:] = np.unpackbits(raw[size + n * whole:])[:n * bits].reshape(n, bits)
        gaps += np.packbits(high, axis=1).ravel().astype(np.uint64) << np.uint64(8 * whole)
    return np.cumsum(gaps, dtype=np.uint64)


class Bitmap:
    """Bits that are compressed on their way to the executors and in the files there."""

    def __init__(self, packed: bytes):
        self.bits = np.frombuffer(zlib.decompress(packed), np.uint8)

    def __reduce__(self) -> tuple:
        return Bitmap, (zlib.compress(self.bits, 1),)


class Slots:
    """The bitmap of repeated fingerprints, broadcast to the executors."""

    def __init__(self, spark, bits: np.ndarray, slot_bits: int):
        self._shared = spark.sparkContext.broadcast(Bitmap(zlib.compress(bits, 1)))
        self._slot_bits = slot_bits

    def test(self, fingerprints: np.ndarray) -> np.ndarray:
        """Which 64-bit fingerprints may occur more than once."""
        slot = (fingerprints >> np.uint64(64 - self._slot_bits)).astype(np.int64)
        return (self._shared.value.bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def chosen(ids: DataFrame) -> Slots:
    """The slots of all values of a one-column frame of longs, for ``may_hold``."""
    return repeated(ids, lambda b: mix(b.column(0).drop_null().to_numpy().view(np.uint64)), least=1)


def may_hold(slots: Slots, ids: pa.Array) -> np.ndarray:
    """Which ids may be among those that ``chosen`` was given; it never misses one."""
    return slots.test(mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)))


def repeated(rows: DataFrame, fingerprints: Callable[[pa.RecordBatch], np.ndarray],
             slot_bits: int = SLOT_BITS, least: int = 2, ending: int = 0) -> Slots:
    """The slots of all fingerprints that ``fingerprints(batch)`` yields more than once.

    With ``least=1``, those of all fingerprints.  With ``ending``, those that differ in so many
    bits after the first 32, but not in the first 32.
    """
    width = 32 + ending if ending else WIDTH
    spark = rows.sparkSession
    owner_bits = max(8, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    owner_bits = min(owner_bits, slot_bits - 3)

    def lists(values: np.ndarray) -> pa.RecordBatch:
        values, counts = np.unique(values >> np.uint64(64 - width), return_counts=True)
        if ending:
            counts[:] = 0
        owners, again, blobs = [], [], []
        for several in (False, True):
            part = values[(counts >= least) == several]
            owner = (part >> np.uint64(width - owner_bits)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(owner)) + 1
            for piece in np.split(part, cuts) if len(part) else []:
                o = int(piece[0]) >> (width - owner_bits)
                owners.append(o)
                again.append(several)
                blobs.append(golomb_encode(piece - np.uint64(o << (width - owner_bits))))
        return pa.RecordBatch.from_arrays(
            [pa.array(owners, pa.int32()), pa.array(again, pa.bool_()), pa.array(blobs, pa.binary())],
            ["owner", "again", "hashes"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(fingerprints(batch))
            size += len(held[-1])
            if size >= BUFFER:
                yield lists(np.concatenate(held))
                held, size = [], 0
        if size:
            yield lists(np.concatenate(held))

    def answer(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        once = [golomb_decode(x) for x in group.hashes[~group.again]]
        found = [golomb_decode(x) for x in group.hashes[group.again]]
        every = np.sort(np.concatenate(once + [distinct(np.concatenate(found))] if found else once))
        if ending:
            every = distinct(every) >> np.uint64(ending) << np.uint64(ending)
        found.append(every[1:][every[1:] == every[:-1]])
        slots = distinct(np.concatenate(found) >> np.uint64(width - slot_bits))
        return pd.DataFrame({"owner": [key[0]], "slots": [golomb_encode(slots)]})

    answers = (rows.mapInArrow(send, "owner int, again boolean, hashes binary")
               .groupBy("owner").applyInPandas(answer, "owner int, slots binary"))
    share = 1 << (slot_bits - owner_bits)
    bits = np.zeros((1 << slot_bits) // 8, np.uint8)
    # Bounded by the number of slots, whatever the number of rows.
    for row in answers.toLocalIterator():
        own = np.zeros(share, np.uint8)
        own[golomb_decode(row.slots).astype(np.int64)] = 1
        bits[row.owner * share // 8:(row.owner + 1) * share // 8] = np.packbits(own)
    return Slots(spark, bits, slot_bits)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the one-column frame ``dropped``.

    Only rows that the bitmap can't clear take part in the join, so most texts stay where
    they are.  Rows with a null ``doc_id`` stay.
    """
    ship_package(docs.sparkSession)
    slots = chosen(dropped)

    @F.pandas_udf("boolean")
    def suspect(ids: pd.Series) -> pd.Series:
        return pd.Series(slots.test(mix(ids.to_numpy(np.int64).view(np.uint64))))

    doubtful = suspect(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)))
    return docs.where(~doubtful).union(docs.where(doubtful).join(dropped.toDF("doc_id"), "doc_id", "left_anti"))
