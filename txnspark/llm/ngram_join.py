"""Join documents whose word shingles overlap, by bounding whole groups first.

Each document is the set of its shingles.  Sets that can be similar share a part:
the shingles are dealt into one part more than two similar sets can differ in, plus
one, so at least two parts agree.  The sets that share parts with the same
smallest set form a group, and large groups are cut into blocks.  A block stores the
union of its members' shingles.  A set from elsewhere is first held against this union,
which bounds its overlap with every member.  Only if that bound reaches the threshold is the
block opened.  Links are reported as a spanning forest, never as all pairs, and sets that are
already connected visit no more of each other's blocks, so a group of near copies costs
about as much as it has members.  Texts that only quote the same passage rarely meet: sets visit
other blocks by their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import exp

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.components import connected_components
from txnspark.llm.exchange import chosen, may_hold, repeated
from txnspark.llm.words import distinct, documents, map_texts, mix, shingle_hashes
from txnspark.session import fresh_folder, ship_package

#: Sets in a block, and sets from elsewhere that one task holds against it.
BLOCK = 512
#: Shingles are counted in 2**16 slots.
COUNTER_BITS = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _levels(percent: int) -> list[int]:
    """Smallest set size of each level; similar sets are at most one level apart."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def part_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Keys of a set's parts, and how many of them every similar set has too.

    For sets of at most u shingles the difference has at most (100 - percent) /
    (100 + percent) * 2u elements.  An empty part gives no key unless so many parts are
    empty that the others might all differ; as very different sets share empty parts, there
    are more parts where elements are few for each.  Sets too small to differ give no key.
    Every element that differs changes one part, so all other parts agree.
    """
    starts, keys, agree = _levels(percent), [], []
    # The share of parts that the smallest sets of a level leave empty, with room for chance.
    spare = 3.5 * exp(-(percent / 100) ** 2 * (100 + percent) / (200 - 2 * percent)) if percent < 100 else 0
    own = int(np.searchsorted(starts, len(shingles), "right")) - 1
    if own < 0:
        return np.zeros(0, np.uint64), 0
    scrambled = mix(shingles + _ODD)
    for level in (own, own + 1):
        differ = (100 - percent) * 2 * (starts[level + 1] - 1) // (100 + percent)
        if not differ:
            continue
        parts = differ + 2 + int(spare * differ)
        part = ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part)
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
        sums = np.add.reduceat(scrambled[order], cuts)
        part = part[order][cuts]
        # A similar set may give no keys for its empty parts.
        agree.append(max(1, len(part) - differ))
        if len(part) <= differ:
            full = np.zeros(parts, np.uint64)
            full[part] = sums
            part, sums = np.arange(parts), full
        keys.append(mix(sums + mix(part.astype(np.uint64) * _ODD + np.uint64(level))))
    return (np.concatenate(keys), min(agree)) if keys else (np.zeros(0, np.uint64), 0)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _name(shingles: np.ndarray) -> int:
    """The ``set_id`` of a set of shingles."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sign(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys, agree`` of every document; ``set_id`` is null for empty texts.

    ``keys`` and ``agree`` are those of ``part_keys``.
    """
    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        sets = [distinct(shingle_hashes(t, size)) for t in texts]
        names = [_name(s) if len(s) else None for s in sets]
        parts = [part_keys(s, percent) for s in sets]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
             pa.array([k.tobytes() for k, _ in parts], pa.binary()), pa.array([n for _, n in parts], pa.int32())],
            ["doc_id", "n_shingles", "set_id", "keys", "agree"])

    return map_texts(docs, rows, "doc_id long, n_shingles long, set_id long, keys binary, agree int")


def _shared_parts(signed: DataFrame) -> DataFrame:
    """``key, set_id, home``: parts that several sets have, and each set's group.

    Sets with fewer such parts than they share with any similar set are left out.
    """
    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)

    slots = repeated(signed.select("keys"), keys_of)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = keys_of(batch)
            sizes = [len(k) // 8 for k in batch.column(0).to_pylist()]
            sets = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), sizes).astype(np.int64)
            kept = slots.test(keys)
            row = np.repeat(np.arange(len(sizes)), sizes)
            kept &= (np.bincount(row[kept], minlength=len(sizes)) >= batch.column(2).to_numpy())[row]
            yield pa.RecordBatch.from_arrays([_signed(keys[kept]), pa.array(sets[kept])], ["key", "set_id"])

    parts = (signed.where("set_id is not null").select("keys", "set_id", "agree")
             .mapInArrow(keep, "key long, set_id long").distinct())
    first = (parts.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
             .where("first < last").drop("last"))
    shared = parts.join(first, "key").checkpoint()
    home = shared.groupBy("set_id").agg(F.min("first").alias("home"))
    return shared.drop("first").join(home, "set_id")


def _forest(members: list[np.ndarray], others: list[np.ndarray], percent: int, inside: bool) -> list[tuple[int, int]]:
    """Links as pairs of positions, members first; enough to connect what is similar.

    Others are held against members only; members against each other only if ``inside``.
    """
    sizes = np.array([len(m) for m in members])
    flat = np.concatenate(members)
    order = np.argsort(flat, kind="stable")
    tokens, owner = flat[order], np.repeat(np.arange(len(members)), sizes)[order]
    union = distinct(tokens)
    parent, links = list(range(len(members) + len(others))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, own in enumerate([*members, *others]):
        if i >= len(members):
            at = np.minimum(np.searchsorted(union, own), len(union) - 1)
            if 100 * int((union[at] == own).sum()) < percent * len(own):
                continue
        elif not inside:
            continue
        low, high = np.searchsorted(tokens, own), np.searchsorted(tokens, own, "right")
        counts = high - low
        at = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(owner[at], minlength=len(members))
        for j in np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)):
            if (a := root(i)) != (b := root(int(j))):
                parent[a] = b
                links.append((i, int(j)))
    return links


def _shingles(docs: DataFrame, signed: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``set_id, shingles`` of the sets in ``wanted``, once each, and of a few others."""
    # One document stands for each set.  Only these leave their task, as shingles.
    standing = (signed.select("set_id", "doc_id").join(wanted, "set_id", "left_semi")
                .groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    slots = chosen(standing.select("doc_id"))

    def sets(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = [distinct(shingle_hashes(t, size)) for t, h in zip(texts, may_hold(slots, ids)) if h]
        found = [s for s in found if len(s)]
        return pa.RecordBatch.from_arrays(
            [pa.array([_name(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
            ["set_id", "shingles"])

    # Rows that repeat an id, or that the bitmap lets pass, bring sets that are known or not asked for.
    return map_texts(docs, sets, "set_id long, shingles binary").dropDuplicates(["set_id"])


def _open_blocks(shingles: Callable[[DataFrame], DataFrame], placed: DataFrame, visits: DataFrame, percent: int,
                 inside: bool) -> DataFrame:
    """Pairs ``a, b`` of similar sets: of a block's members, if ``inside``, and of a visitor and a member.

    ``placed`` has the block of each set, ``visits`` the other blocks that sets are held against;
    ``shingles`` gives ``set_id, shingles`` of the sets in a frame.
    """
    counts = visits.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / (4 * BLOCK)).cast("int").alias("n"))
    turn = F.pmod(F.xxhash64("set_id"), F.col("n")).cast("int")
    turns = F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1))
    rows = (visits.join(counts, "block").select("set_id", "block", turn.alias("turn"), F.lit(False).alias("member"))
            .union(placed.join(counts, "block", "left" if inside else "inner")
                   .select("set_id", "block", turns.alias("turn"), F.lit(True).alias("member"))).checkpoint())

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["member", "set_id"], ascending=[False, True])
        found = [np.frombuffer(s, np.uint64) for s in group.shingles]
        names, members = group.set_id.to_numpy(), int(group.member.sum())
        links = _forest(found[:members], found[members:], percent, inside and group.turn.iloc[0] == 0) if members else []
        return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]}, dtype="int64")

    return rows.join(shingles(rows), "set_id").groupBy("block", "turn").applyInPandas(link, "a long, b long")


def _strangers(parts: DataFrame, known: DataFrame, signed: DataFrame) -> DataFrame:
    """``set_id`` of the sets that may be similar to a set of another block and another component.

    Such a set holds as many parts together with other components as it shares with any similar set.
    """
    held = parts.select("key", "set_id").join(known, "set_id")
    mixed = (held.groupBy("key").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("root", "block")])
             .where("min_root < max_root and min_block < max_block").select("key"))
    return (held.join(mixed, "key").groupBy("set_id").agg(F.count(F.lit(1)).alias("shared"))
            .join(signed.groupBy("set_id").agg(F.min("agree").alias("agree")), "set_id")
            .where("shared >= agree").select("set_id"))


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def rarest(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, key``: the rarest shingles of each set; any two similar sets have one of them in common.

    Similar sets share at least ``percent`` hundredths of each one's shingles.  So the first shingle that
    they share, in any order that is the same for all sets, has no more than the others before it.  The
    order is by frequency, which keeps passages that many texts quote out of the keys of texts with
    enough words of their own.  Frequencies are counted by slots of hashes, so their table has a fixed size.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            counts += np.bincount(_slot(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)),
                                  minlength=len(counts))
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(counts[slots])], ["slot", "n"])

    # At most one row for each slot.
    found = (sets.select("shingles").mapInArrow(tally, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(1 << COUNTER_BITS, np.int64)
    frequency[found.slot.to_numpy(np.int64)] = found.n.to_numpy(np.int64)
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, kept = batch.column(0).to_numpy(), []
            for own in batch.column(1).to_pylist():
                own = np.frombuffer(own, np.uint64)
                often = shared.value[_slot(own)]
                first = np.lexsort((own, often))[:len(own) - -(-percent * len(own) // 100) + 1]
                # A shingle that was counted once is in no other set.
                kept.append(own[first[often[first] > 1]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(names, np.array([len(k) for k in kept], np.int64))),
                 _signed(np.concatenate([np.zeros(0, np.uint64), *kept]))], ["set_id", "key"])

    return sets.select("set_id", "shingles").mapInArrow(keys, "set_id long, key long")


def _place(keys: DataFrame) -> DataFrame:
    """``set_id, block``: sets with a common key lie together, so a key that many sets have fills few blocks.

    A set goes to the commonest of its keys.  One without any meets nobody and is left out.
    """
    often = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    home = keys.join(often, "key").groupBy("set_id").agg(F.max(F.struct("n", "key")).key.alias("home"))
    blocks = home.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n"))
    return home.join(blocks, "home").select(
        "set_id", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), F.col("n"))).alias("block"))


def _visits(keys: DataFrame, known: DataFrame) -> DataFrame:
    """``set_id, block``: earlier blocks that hold one of a set's keys in a set of another component.

    ``known`` has the block and the component of each set.  A group of near copies that already is
    one component causes no visits, however large it is.  Keys from one passage are mostly held by the
    same blocks; a set looks at such a list of blocks once, not once for each key.
    """
    held = keys.join(known, "set_id")
    # The only component that has the key in this block, or null if there are several.
    only = F.when(F.min("root") == F.max("root"), F.min("root")).alias("only")
    where = (held.groupBy("key", "block").agg(only)
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("block", "only"))).alias("blocks"))
             .where(F.size("blocks") > 1)
             .where(F.exists("blocks", lambda b: b.only.isNull() | (b.only != F.col("blocks")[0].only)))
             .withColumn("list", F.xxhash64("blocks")).checkpoint())
    lists = where.groupBy("list").agg(F.first("blocks").alias("blocks"))
    strange = F.filter("blocks", lambda b: (b.block < F.col("block")) & (b.only.isNull() | (b.only != F.col("root"))))
    return (held.join(where.select("key", "list"), "key").select("set_id", "block", "root", "list").distinct()
            .join(lists, "list").select("set_id", F.explode(F.transform(strange, lambda b: b.block)).alias("block"))
            .distinct())


def similar_sets(docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of ``set_id`` that connect all similar sets.

    At first, sets meet in their own block and in the first block of their group.  What this connects
    need not meet again.  Sets that still share enough parts with other components are placed anew by
    their rarest shingles, and visit each other's blocks if they share one of these.
    """
    parts = _shared_parts(signed).checkpoint()
    homes = parts.select("set_id", "home").distinct()
    blocks = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n"))
    number = F.pmod(F.xxhash64("set_id"), F.col("n"))
    placed = homes.join(blocks, "home").select("set_id", F.xxhash64("home", number).alias("block"),
                                               F.xxhash64("home", F.lit(0).cast("long")).alias("first")).checkpoint()
    near = _open_blocks(lambda rows: _shingles(docs, signed, rows, size), placed.select("set_id", "block"),
                        placed.where("block != first").select("set_id", F.col("first").alias("block")),
                        percent, inside=True)
    roots = connected_components(near)
    known = (placed.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("set_id", "block", F.coalesce("root", "set_id").alias("root")).checkpoint())
    linked = known.where("set_id != root").select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    strangers = _strangers(parts, known, signed).checkpoint()
    if strangers.isEmpty():
        return linked
    sets = _shingles(docs, signed, strangers, size).join(strangers, "set_id", "left_semi").checkpoint()
    keys = rarest(sets, percent).checkpoint()
    again = _place(keys).checkpoint()
    visits = _visits(keys, again.join(known.select("set_id", "root"), "set_id")).checkpoint()
    return linked.union(_open_blocks(lambda rows: sets, again, visits, percent, inside=True))


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of ``size``-word shingles
    is at least ``percent`` hundredths; ``component_id`` is the smallest ``doc_id`` that
    links reach.  Words ignore the case of A-Z.  A text of fewer words is one shingle; a
    null or blank text links with nothing, and neither does a row without a ``doc_id``.
    Repeated rows get the same component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_folder(spark, "shingle-sets")
    sign(docs, size, percent).write.parquet(path)
    signed = spark.read.parquet(path)
    known = signed.where("doc_id is not null")
    roots = connected_components(similar_sets(docs, known, size, percent))
    sets = (known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
            .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left"))
    least = sets.where("root is not null").groupBy("root").agg(F.min("first").alias("least"))
    sets = sets.join(least, "root", "left").select("set_id", F.coalesce("least", "first").alias("component"))
    return signed.join(sets, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return jaccard_groups(documents(spark, tables_dir), size=3, percent=90)
