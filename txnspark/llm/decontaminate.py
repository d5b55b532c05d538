"""Find benchmark items in training documents.

The items are indexed by their pairs of neighbouring words, and every passage of every
document is a query.  Scores are BM25, as a share of what the item scores against
itself, so one threshold suits short and long items.  The search skips items that can't reach the threshold: first by each
term's largest share, then by the largest in the block of postings at hand.  What
remains is verified: the item's question and its answer both have to occur in the
passage, word sequence by word sequence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import reduce
from itertools import repeat
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from txnspark.llm.words import documents, map_texts
from txnspark.session import ship_package, work_root
from txnspark.sources.tables import read_table

#: Share of an item's own score that a passage has to reach, and of its word sequences.
SCORE, OVERLAP = 0.5, 0.6
#: Items in one index, and postings in one block.
INDEX_ITEMS, POSTINGS = 20_000, 64

_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def sequences(words: list[str], size: int = 3) -> set[tuple[str, ...]]:
    """The word sequences of ``size``, or the whole text if it is shorter."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def neighbours(words: list[str]) -> list[str]:
    """Each pair of neighbouring words.  The end counts as one, so a single word has a pair."""
    return [f"{a} {b}" for a, b in zip(words, words[1:])] or [f"{w} " for w in words]


class Statistics(NamedTuple):
    """What term weights depend on: the number of items, their mean length, and how many have a pair of words."""

    items: int
    mean: float
    found: dict[str, int]

    @classmethod
    def of(cls, items: list[tuple[int, str, str]]) -> Statistics:
        texts = [neighbours(words_of(question) + words_of(answer)) for _, question, answer in items]
        texts = [t for t in texts if t]
        return cls(len(texts), sum(map(len, texts)) / max(1, len(texts)), Counter(p for t in texts for p in set(t)))


class ItemIndex:
    """Inverted index of items with the largest score share of each block of postings."""

    def __init__(self, items: list[tuple[int, str, str]], known: Statistics | None = None,
                 k1: float = 1.2, b: float = 0.75):
        """``items`` are (id, question, answer); ``known`` holds the statistics of a larger set they belong to."""
        known = known or Statistics.of(items)
        parts = [(i, words_of(question), words_of(answer)) for i, question, answer in items]
        parts = [(i, q, a) for i, q, a in parts if q or a]
        self.items = [(i, sequences(q), sequences(a)) for i, q, a in parts]
        self.longest = max((len(q) + len(a) for _, q, a in parts), default=1)
        self.words = {w: n for n, w in enumerate(dict.fromkeys(w for _, q, a in parts for w in q + a))}
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for n, (_, q, a) in enumerate(parts):
            codes = self._pairs(q + a).tolist()
            found = {t: known.found[pair] for t, pair in zip(codes, neighbours(q + a))}
            part = {t: log(1 + (known.items - found[t] + 0.5) / (found[t] + 0.5))
                    * c * (k1 + 1) / (c + k1 * (1 - b + b * len(codes) / known.mean)) for t, c in Counter(codes).items()}
            total = sum(part.values())
            for t, score in part.items():
                postings[t].append((n, score / total))
        self.terms = np.array(sorted(postings), np.int64)
        lists = [postings[t] for t in self.terms.tolist()]
        self.where = [[n for n, _ in p] for p in lists]
        self.share = [[s for _, s in p] for p in lists]
        self.block = [[max(s[i:i + POSTINGS]) for i in range(0, len(s), POSTINGS)] for s in self.share]
        self.most = np.array([max(b) for b in self.block])

    def _pairs(self, words: list[str]) -> np.ndarray:
        """A code for each pair of neighbours, or -1 where the items lack one of the two words.

        The end of a text counts as a neighbour, so a text of one word has a pair.
        """
        known = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        after = np.append(known[1:], len(self.words)) if len(words) == 1 else known[1:]
        known = known[:len(after)]
        return np.where((known < 0) | (after < 0), -1, known * (len(self.words) + 1) + after)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items to which the given different terms give a share of at least ``least``."""
        found, at = [], {t: 0 for t in terms}
        while True:
            # Terms by the item they are at; the pivot is the first item that might do.
            open_ = sorted((self.where[t][i], t) for t, i in at.items() if i < len(self.where[t]))
            bound, pivot = 0.0, None
            for n, t in open_:
                bound += self.most[t]
                if bound >= least:
                    pivot = n
                    break
            if pivot is None:
                return found
            near = [t for n, t in open_ if n <= pivot]
            for t in near:
                at[t] = bisect_left(self.where[t], pivot, at[t])
            near = [t for t in near if at[t] < len(self.where[t])]
            if not near:
                continue
            if sum(self.block[t][at[t] // POSTINGS] for t in near) >= least:
                hits = [t for t in near if self.where[t][at[t]] == pivot]
                if (score := sum(self.share[t][at[t]] for t in hits)) >= least:
                    found.append((pivot, score))
                for t in hits:
                    at[t] += 1
            else:
                # No item before the end of the nearest block, or before the next term, can do.
                ends = [self.where[t][min(len(self.where[t]), (at[t] // POSTINGS + 1) * POSTINGS) - 1] for t in near]
                skip = max(pivot + 1, min([e + 1 for e in ends] + [n for n, t in open_ if n > pivot]))
                for t in near:
                    at[t] = bisect_left(self.where[t], skip, at[t])

    def leaks(self, text: str, least: float = SCORE, overlap: float = OVERLAP) -> list[tuple]:
        """(item id, score, question overlap, answer overlap) of each item that ``text`` holds.

        Passages are twice as long as the longest item and overlap by half, so every item
        lies within one of them.
        """
        words, best = words_of(text), {}
        if not words or not len(self.terms):
            return []
        pairs = self._pairs(words)
        at = np.flatnonzero(pairs >= 0)
        term = np.minimum(np.searchsorted(self.terms, pairs[at]), len(self.terms) - 1)
        same = self.terms[term] == pairs[at]
        at, term = at[same], term[same]
        # What all terms of a passage could give at most; only passages that might do are searched.
        total = np.append(0, np.cumsum(self.most[term]))
        starts = np.arange(0, max(1, len(words) - self.longest), self.longest)
        low, high = np.searchsorted(at, starts), np.searchsorted(at, starts + 2 * self.longest)
        for n in np.flatnonzero(total[high] - total[low] >= least - 1e-9):
            start, own = int(starts[n]), np.array(sorted(set(term[low[n]:high[n]].tolist())))
            hits = self.search(own.tolist(), least)
            passage = sequences(words[start:start + 2 * self.longest]) if hits else set()
            single = {n: sequences(words[start:start + 2 * self.longest], n) for n in (1, 2)} if hits else {}
            for n, score in hits:
                item, *parts = self.items[n]
                shares = [sum(s in single.get(len(s), passage) for s in p) / len(p) if p else None for p in parts]
                if all(s is None or s >= overlap for s in shares) and score > best.get(item, (0,))[0]:
                    best[item] = (score, *shares)
        return [(item, *found) for item, found in best.items()]


@F.pandas_udf(ArrayType(StringType()))
def _item_pairs(questions: pd.Series, answers: pd.Series) -> pd.Series:
    return pd.Series([neighbours(words_of(q) + words_of(a)) for q, a in zip(questions, answers)])


def leaked_items(docs: DataFrame, items: DataFrame, least: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every leak.

    ``items`` has ``item_id, question, answer``.  An overlap is null where the item has no such
    part; items without words are never found, and null texts hold none.  Items are
    indexed in blocks of bounded size, each held against all documents; term weights
    come from all items, so scores don't depend on the blocks.  Repeated
    documents give repeated rows; of items that repeat an id the best match counts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_root(spark)
    items = items.select(F.col("item_id").cast("long"), "question", "answer", _item_pairs("question", "answer").alias("pairs"))
    items = items.where(F.size("pairs") > 0).checkpoint()
    number, mean = items.agg(F.count(F.lit(1)), F.mean(F.size("pairs"))).first()
    blocks = max(1, -(-number // INDEX_ITEMS))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks)))
    terms = items.select("block", F.explode(F.array_distinct("pairs")).alias("pair"))
    found = terms.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))

    def held_against(block: int) -> DataFrame:
        own = items.where(F.col("block") == block).select("item_id", "question", "answer").collect()
        counts = found.join(terms.where(F.col("block") == block), "pair", "left_semi").collect()
        index = ItemIndex([tuple(r) for r in own], Statistics(number, mean or 0.0, dict(map(tuple, counts))))
        shared = spark.sparkContext.broadcast(index)

        def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
            found = [(i, *leak) for i, t in zip(ids.to_pylist(), texts)
                     for leak in shared.value.leaks(t.decode("utf-8", "replace"), least, overlap)]
            columns = zip(*found) if found else [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return map_texts(docs, rows, "doc_id long, item_id long, score double, question_overlap double, "
                                     "answer_overlap double")

    return reduce(DataFrame.union, map(held_against, range(blocks)))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The items of the ``benchmark`` table: the last sentence or line is the answer.

    An item of one sentence is a question without an answer.
    """
    answer = F.regexp_extract(F.trim("text"), r"(?s)^.*(?:[.?!]\s+|\n)(.+)$", 1)
    items = read_table(spark, tables_dir, "benchmark").withColumn("answer", answer)
    return items.select("item_id", F.expr("left(trim(text), length(trim(text)) - length(answer))").alias("question"), "answer")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a training document gives away."""
    return leaked_items(documents(spark, tables_dir), benchmark_items(spark, tables_dir))
