"""Byte-pair encoding with a SentencePiece vocabulary, exact and in linear time.

Merging pair by pair visits a word again and again.  Here a word is covered from
left to right by its longest pieces instead, found in one Aho-Corasick pass.
Two neighbours are allowed only if merging their joined text gives exactly these
two pieces.  A position from which no cover reaches the end is marked as failed
and never tried again.  The cover that remains is the one that merging finds.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.words import Memo, documents, map_texts
from txnspark.session import ship_package

SPACE = "▁"
MODEL = "piece_bpe_32k.model"

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Codec:
    """Encode and decode texts with the pieces and merge scores of one vocabulary.

    ``scores`` maps the pieces that merging may build to their scores, ``ids``
    maps them to ids, and ``bytes_`` lists the ids of the 256 byte pieces.  A
    character without a piece is written as its UTF-8 bytes.
    """

    def __init__(self, ids: dict[str, int], scores: dict[str, float], bytes_: list[int], silent: set[int]):
        self.ids, self.scores, self.bytes = ids, scores, bytes_
        written = {i: p.replace(SPACE, " ").encode() for p, i in ids.items()}
        written |= {i: bytes([b]) for b, i in enumerate(bytes_)} | dict.fromkeys(silent, b"")
        #: What each id is written as, one after the other, and where each begins.
        parts = [written.get(i, " ⁇ ".encode()) for i in range(max(written, default=-1) + 1)]
        self._written = np.frombuffer(b"".join(parts), np.uint8)
        self._begins = np.cumsum([0, *map(len, parts)])
        self._marked = {i for p, i in ids.items() if p[:1] == SPACE}
        self._ready = False

    @classmethod
    def load(cls, path: str) -> Codec:
        """Read the vocabulary of a SentencePiece model file of type BPE."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i)}
        bytes_ = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in every if i not in special and not model.is_byte(i)]
        return cls({model.id_to_piece(i): i for i in plain},
                   {model.id_to_piece(i): model.get_score(i) for i in plain}, bytes_,
                   {i for i in special if model.is_control(i)})

    def __getstate__(self) -> dict:
        return {k: vars(self)[k] for k in ("ids", "scores", "bytes", "_written", "_begins", "_marked")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, _ready=False)

    def _prepare(self) -> None:
        """Build what each worker derives from the vocabulary."""
        self._finder = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self._finder.add_word(piece, (len(piece) - 1, piece))
        self._finder.make_automaton()
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "")
                         for p in self.ids}
        # Pieces never cross into the next word's space mark or a character that no piece has,
        # so a text can be cut there.
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        line = "" if any("\n" in p for p in self.ids) else "\n"
        self._words = re.compile(f".+|{SPACE}+" if crossing else f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+|\n", re.S)
        self._characters = frozenset(p for p in self.ids if len(p) == 1)
        self._fits = Memo(lambda pair: self.merge("".join(pair)) == list(pair))
        self._encoded = Memo(self._encode_word)
        self._ready = True

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until no pair forms a piece."""
        if len(text) <= 40:
            parts, score = list(text), self.scores.get
            while len(parts) > 1:
                found = [score(a + b, -inf) for a, b in zip(parts, parts[1:])]
                if (best := max(found)) == -inf:
                    break
                i = found.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            return parts
        # A queue of pairs keeps long texts from being scanned again for each merge.
        parts, left, right = list(text), list(range(-1, len(text) - 1)), list(range(1, len(text) + 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(parts) and (both := parts[i] + parts[j]) in self.scores:
                heapq.heappush(heap, (-self.scores[both], i, j, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, both = heapq.heappop(heap)
            if not parts[i] or not parts[j] or right[i] != j or parts[i] + parts[j] != both:
                continue
            parts[i], parts[j] = both, ""
            right[i] = right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            offer(left[i], i)
            offer(i, right[i])
        return [p for p in parts if p]

    def _cover(self, word: str) -> list[str]:
        """The pieces of ``word``, of which every character is one."""
        size = len(word)
        longest = list(word)
        for end, (back, piece) in self._finder.iter(word):
            longest[end - back] = piece  # later ends come later and are longer
        piece = longest[0]
        if len(piece) == size:
            return [piece]
        failed, cover, at, fits, shorter = bytearray(size + 1), [], 0, self._fits, self._shorter
        while at < size:
            end = at + len(piece)
            if piece and not failed[end] and (not cover or fits[cover[-1], piece]):
                cover.append(piece)
                at = end
                piece = longest[at] if at < size else ""
            elif piece and shorter[piece]:
                piece = shorter[piece]
            else:
                failed[at] = 1
                piece = cover.pop()
                at -= len(piece)
        return cover

    def _encode_word(self, word: str) -> bytes:
        out: list[int] = []
        plain = self._characters.issuperset(word)
        for known, run in ((True, word),) if plain else self._runs(word):
            if known:
                # Pieces of repeated spaces have equal scores; only merging itself settles their order.
                out += map(self.ids.__getitem__, self.merge(run) if SPACE * 2 in run else self._cover(run))
            else:
                out += [self.bytes[b] for b in run.encode()]
        return array("i", out).tobytes()

    def _runs(self, word: str) -> Iterator[tuple[bool, str]]:
        start = 0
        for i in range(1, len(word) + 1):
            if i == len(word) or (word[i] in self._characters) != (word[start] in self._characters):
                yield word[start] in self._characters, word[start:i]
                start = i

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin or end marks."""
        if not self._ready:
            self._prepare()
        if not text:
            return np.zeros(0, np.int32)
        words = self._words.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self._encoded.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        sizes = self._begins[ids + 1] - self._begins[ids]
        ends = np.cumsum(sizes)
        if not len(ids) or not ends[-1]:
            return ""
        at = np.repeat(self._begins[ids] - ends + sizes, sizes) + np.arange(ends[-1])
        text = self._written[at].tobytes().decode("utf-8", "each_byte")
        # The mark before the first word isn't part of the text.
        return text[1:] if int(ids[np.argmax(sizes > 0)]) in self._marked else text


def encode_texts(docs: DataFrame, codec: Codec) -> DataFrame:
    """``doc_id`` and ``ids array<int>`` of every document.

    A null text counts as empty and has no ids.  Rows are kept as they are,
    repeats and null ids included.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        encoded = [shared.value.encode(t.decode("utf-8", "replace")) for t in texts]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        flat = np.concatenate(encoded) if encoded else np.zeros(0, np.int32)
        return pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, flat)], ["doc_id", "ids"])

    return map_texts(docs, rows, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to ``doc_id`` and ``ids``.  Null ids give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(codec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, np.int32)
            texts = [shared.value.decode(x.values.to_numpy() if x.is_valid else none) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results.

    ``model`` is a SentencePiece BPE model file, by default the one in ``TOKENIZER_DIR``.
    """
    codec = Codec.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    both = decode_ids(encode_texts(documents(spark, tables_dir), codec), codec)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
