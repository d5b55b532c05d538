"""Byte-level BPE that encodes the parts of long texts in parallel.

A text is first split into words by a pattern, then the bytes of each word are merged by rank.
Where the pattern splits depends only on what follows, so two runs that once split at the
same place split alike from there on.  A long text is therefore cut into overlapping chunks,
each of which any task may split from its own start.  Neighbours are stitched
at the first place in their overlap where both split.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.sentencepiece_codec import Codec
from txnspark.llm.words import Memo, documents, map_texts
from txnspark.session import ship_package

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How texts are split into words: L stands for letters, N for numbers, S for white space.
PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: Characters of a chunk, and by how many it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10


def _class_ranges(name: str) -> str:
    """The characters of a Unicode class as regular expression ranges, as tiktoken knows them."""
    from tiktoken import Encoding

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = Encoding("bytes", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    codes = list(map(ord, bytes(single.encode_ordinary(every)).decode()))
    starts = [c for before, c in zip([-1, *codes], codes) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -1]) if after != c + 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))


class ByteCodec:
    """Encode and decode texts with the ranks of one vocabulary; ids travel as unsigned 32-bit integers."""

    #: Ranks serve as scores, so pairs merge as in any other BPE vocabulary.
    merge = Codec.merge

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, pattern
        self._ready = False

    @classmethod
    def load(cls, path: str) -> ByteCodec:
        """Read a rank file: a base64 token and its id on each line."""
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        return cls(ranks, PATTERN.format(L=_class_ranges(r"\p{L}"), N=_class_ranges(r"\p{N}"), S=_class_ranges(r"\s")))

    def __reduce__(self) -> tuple:
        return ByteCodec, (self.ranks, self.pattern)

    def _prepare(self) -> None:
        """Build what each worker derives from the vocabulary."""
        self.split = re.compile(self.pattern).findall
        # Merging works on texts, in which each character stands for a byte.
        self.scores = {token.decode("latin-1"): -i for token, i in self.ranks.items()}
        self._tokens = {i: token for token, i in self.ranks.items()}
        self.word = Memo(self._encode_word)
        self._ready = True

    def _encode_word(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        parts = [text] if text in self.scores else self.merge(text)
        return array("I", [-self.scores[p] for p in parts]).tobytes()

    def words(self, text: str) -> list[str]:
        """``text``, cut where merging never crosses."""
        if not self._ready:
            self._prepare()
        return self.split(text)

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        return b"".join([self.word[w] for w in self.words(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for, one token after the other."""
        if not self._ready:
            self._prepare()
        return b"".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


def _encode_chunk(codec: ByteCodec, body: str, chunk: int, overlap: int) -> tuple[bytes, list[int], list[int]]:
    """The ids of a chunk, where it splits in both overlaps, and how many ids come before each split.

    The end of an overlap is left out, as text that is missing there could move its splits.
    """
    words = codec.words(body)
    ids = [codec.word[w] for w in words]
    starts, before = accumulate(map(len, words), initial=0), accumulate((len(i) // 4 for i in ids), initial=0)
    near = [(s, n) for s, n in zip(starts, before) if s < overlap // 2 or chunk <= s < chunk + overlap // 2]
    return b"".join(ids), [s for s, _ in near], [n for _, n in near]


def _stitch(codec: ByteCodec, chunks: list, chunk: int) -> bytes:
    """The ids of a text from its chunks, in order."""
    ids, begin = [], 0
    for this, after in zip(chunks, chunks[1:]):
        head = dict(zip(after.splits, after.before))
        both = [(n, head[s - chunk]) for s, n in zip(this.splits, this.before) if s >= chunk and s - chunk in head]
        if not both:  # one word fills the overlap
            return codec.encode("".join(c.body[:chunk] for c in chunks))
        end, following = both[0]
        ids.append(this.ids[4 * begin:4 * end])
        begin = following
    return b"".join([*ids, chunks[-1].ids[4 * begin:]])


def encode_texts(docs: DataFrame, codec: ByteCodec, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` of every document: little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads.

    A null text counts as empty and has no ids.  Rows are kept as they are, repeats and null
    ids included; other columns are not read.  Texts of more than ``chunk`` characters are encoded in
    chunks, once for all rows that repeat them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    ship_package(docs.sparkSession)

    def whole(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        encoded = [shared.value.encode(t.decode("utf-8", "replace")) for t in texts]
        return pa.RecordBatch.from_arrays([ids, pa.array(encoded, pa.binary())], ["doc_id", "ids"])

    def cut(_: pa.Array, texts: list[bytes], names: pa.Array) -> pa.RecordBatch:
        rows = [(name, at // chunk, text[at:at + chunk + overlap])
                for name, text in zip(names.to_pylist(), (t.decode("utf-8", "replace") for t in texts))
                for at in range(0, len(text), chunk)]
        return pa.RecordBatch.from_pylist([dict(zip(("text_id", "part", "body"), r)) for r in rows], pa.schema(
            [("text_id", pa.string()), ("part", pa.int32()), ("body", pa.string())]))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_encode_chunk(shared.value, body, chunk, overlap) for body in batch.body]
            yield batch.assign(ids=[f[0] for f in found], splits=[f[1] for f in found], before=[f[2] for f in found])

    def stitch(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
        ordered = list(chunks.sort_values("part").itertuples())
        return pd.DataFrame({"text_id": [key[0]], "ids": [_stitch(shared.value, ordered, chunk)]})

    size = F.length(F.coalesce("text", F.lit("")))
    long = docs.where(size > chunk).select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                           F.sha2(F.col("text").cast("binary"), 256).alias("text_id"))
    chunks = map_texts(long, cut, "text_id string, part int, body string", ("text_id",))
    stitched = (chunks.dropDuplicates(["text_id", "part"])
                .mapInPandas(encode, "text_id string, part int, body string, ids binary, splits array<int>, before array<int>")
                .groupBy("text_id").applyInPandas(stitch, "text_id string, ids binary"))
    return (map_texts(docs.where(size <= chunk), whole, "doc_id long, ids binary")
            .union(long.join(stitched, "text_id").select("doc_id", "ids")))


def decode_ids(encoded: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add ``text``, the bytes that ``ids`` stand for, to ``doc_id`` and ``ids``.  Null ids give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text binary")


def encoded_documents(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results.

    ``ranks`` is a file of token ranks, by default the multilingual one in ``TOKENIZER_DIR``.
    """
    codec = ByteCodec.load(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    both = decode_ids(encode_texts(documents(spark, tables_dir), codec), codec)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
