"""Count the pieces that greedy longest-match splitting gives, without making them.

The vocabulary becomes a trie.  Where a word leaves the trie, the node's failure
link leads to the node that stands for what is left after the longest pieces have
been cut off, and the node stores how many pieces that were.  Each character is
read once, so a word takes time in proportion to its length.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from txnspark.llm.sentencepiece_codec import MODEL, SPACE, Codec
from txnspark.llm.words import Memo, documents, map_texts


class Automaton:
    """Greedy piece counts of single words for a vocabulary."""

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][c]
            whole[node] = node > 0
        #: Where to go on after the longest pieces are cut off, or -1; and how many those are.
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for node in level:
                for c, child in self.next[node].items():
                    below.append(child)
                    if whole[child]:
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    at, count = self.fail[node], self.popped[node]
                    while at >= 0 and c not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.next[at][c], count
            level = below

    def count(self, word: str) -> int:
        """Pieces of ``word``; a word that the pieces can't cover counts as one."""
        node = count = 0
        for c in word:
            while c not in self.next[node]:
                if self.fail[node] < 0:
                    return 1
                count += self.popped[node]
                node = self.fail[node]
            node = self.next[node][c]
        while node:
            if self.fail[node] < 0:
                return 1
            count += self.popped[node]
            node = self.fail[node]
        return count


def token_counts(docs: DataFrame, pieces: list[str], mark: str = SPACE) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document.

    Words are runs without white space, and ``mark`` is put before each, as pieces
    that begin a word have it.  A null or blank text has 0 of both.  Repeated rows
    and null ids are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    counts = Memo(None)

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        if counts._make is None:
            automaton = Automaton(shared.value)
            counts._make = lambda word: automaton.count(mark + word)
        words = [t.decode("utf-8", "replace").split() for t in texts]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(w) for w in words], pa.int64()),
             pa.array([sum(map(counts.__getitem__, w)) for w in words], pa.int64())],
            ["doc_id", "n_words", "n_tokens"])

    return map_texts(docs, rows, "doc_id long, n_words long, n_tokens long")


def count_document_tokens(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Greedy token counts of all documents with the pieces of a SentencePiece model file."""
    codec = Codec.load(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return token_counts(documents(spark, tables_dir), list(codec.ids))
