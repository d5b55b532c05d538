"""Find toxic texts with a factorization machine over hashed terms.

A linear model adds up what each term says alone.  The factorization machine also
gives every term a short vector, and the product of two vectors says what the terms
mean together, such as an insult next to the name of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnspark.llm.words import Memo, distinct, documents, fold, map_texts
from txnspark.sources.tables import read_table

#: Hashed terms, and the length of a term's vector.
TERMS, FACTORS = 1 << 18, 6
#: At most this many labelled documents are used for learning.
SAMPLE = 12_000
THRESHOLD = 0.3
#: Rare terms are learnt from this many texts on, if their labels stand out by so many standard deviations.
RARE, TELLING = 3, 2.5


def word_terms(word: str) -> np.ndarray:
    """The hashed terms of a word: itself and its beginnings of four to seven letters.

    Beginnings tie the forms of a word together in languages that build long words.
    """
    parts = {word, *(f"{word[:n]}-" for n in range(4, 8) if len(word) > n)}
    return np.array([xxhash.xxh64_intdigest(p) % TERMS for p in sorted(parts)], np.int32)


_TERMS = Memo(word_terms)
_MARKS = str.maketrans(dict.fromkeys("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", " "))


def text_words(text: bytes) -> list[str]:
    """The different words of a text, in lower case, without ASCII punctuation."""
    return sorted(set(text.decode("utf-8", "replace").lower().translate(_MARKS).split()))


def scale(n):
    """The weight of each of ``n`` terms."""
    return n ** -0.25


class FactorizationMachine:
    """Logistic model of a text's terms and their pairs.

    A text with n terms weighs each of them by ``scale(n)``, so that many harmless
    terms don't outvote a few telling ones, and long and short texts compare.
    """

    def __init__(self, bias: float, weights: np.ndarray):
        #: One row for each term: its own weight, then its vector.
        self.bias, self.weights = bias, weights
        known = weights[:, 1] != 0
        self._terms = np.column_stack([known, weights, np.square(weights[:, 1:]).sum(1)]).astype(np.float32)
        self._terms[~known] = 0
        self._words = Memo(self._word, limit=100_000)

    def __getstate__(self) -> dict:
        return {"bias": self.bias, "weights": self.weights}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _word(self, word: str) -> bytes:
        """What a word adds: known terms, sums of weights and vectors, squares of the vectors.

        As bytes, the words of a text join into one array faster than arrays do."""
        return np.add.reduce(self._terms[word_terms(word)], axis=0).tobytes()

    def score(self, text: bytes) -> float:
        words = text_words(text)
        total = np.zeros(FACTORS + 3)
        for at in range(0, len(words), 10_000):
            added = b"".join(map(self._words.__getitem__, words[at:at + 10_000]))
            total += np.frombuffer(added, np.float32).reshape(-1, len(total)).sum(axis=0, dtype=np.float64)
        n = max(total[0], 1)
        pairs = (np.square(total[2:-1]).sum() - total[-1]) / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + total[1] * scale(n) + pairs * scale(n) ** 2, -30, 30))))


def fit(terms: list[np.ndarray], labels: np.ndarray, least: int = 40, epochs: int = 10, rate: float = 0.1,
        batch: int = 64, decay: float = 0.05, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batches with a step size of its own for every weight.

    Terms in fewer than ``least`` texts keep a weight of 0, as they would only be learnt by heart,
    unless they are in ``RARE`` texts or more whose labels differ from the others by over
    ``TELLING`` standard deviations.  So a small table teaches its telling terms too.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    texts, toxic = np.zeros(TERMS, np.int64), np.zeros(TERMS)
    for own, label in zip(terms, labels):
        own = distinct(own)
        texts[own] += 1
        toxic[own] += label
    telling = np.abs(toxic - texts * share) >= TELLING * np.sqrt(texts * share * (1 - share))
    known = (texts >= least) | (telling & (texts >= RARE))
    terms = [own[known[own]] for own in terms]
    rng = np.random.default_rng(seed)
    weights = np.zeros((TERMS, FACTORS + 1), np.float32)
    weights[:, 1:] = rng.normal(0, 0.05, (TERMS, FACTORS)) * known[:, None]
    speed = np.full(weights.shape, 1e-3, np.float32)
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            rows = rows[[len(terms[r]) > 0 for r in rows]]
            if not len(rows):
                continue
            sizes = np.array([len(terms[r]) for r in rows])
            flat, starts = np.concatenate([terms[r] for r in rows]), np.cumsum([0, *sizes[:-1]])
            own = weights[flat]
            sums = np.add.reduceat(own, starts)
            pairs = (np.square(sums[:, 1:]).sum(1) - np.add.reduceat(np.square(own[:, 1:]).sum(1), starts)) / 2
            by = scale(sizes.astype(np.float64))
            z = bias + sums[:, 0] * by + pairs * by ** 2
            error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]
            slope = np.repeat(error * by ** 2, sizes)[:, None] * (np.repeat(sums, sizes, axis=0) - own)
            slope[:, 0] = np.repeat(error * by, sizes)
            order = np.argsort(flat, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(flat[order])))
            used = flat[order][cuts]
            step = np.add.reduceat(slope[order], cuts) + decay * weights[used]
            speed[used] += np.square(step)
            weights[used] -= rate * step / np.sqrt(speed[used])
            bias -= 0.01 * float(error.mean())
    return FactorizationMachine(bias, weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def rows(_: pa.Array, texts: list[bytes], toxic: pa.Array) -> pa.RecordBatch:
        found = [np.concatenate([np.zeros(0, np.int32), *map(_TERMS.__getitem__, text_words(t))]) for t in texts]
        return pa.RecordBatch.from_arrays(
            [pa.array([f.tobytes() for f in found], pa.binary()), toxic.cast(pa.int32())], ["terms", "toxic"])

    # The sample's size is bounded, so it can be sent to every task and read back whole.
    found = map_texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows,
                      "terms binary, toxic int", ("toxic",))
    terms, toxic = [], []
    for row in found.toLocalIterator():
        terms.append(np.frombuffer(row.terms, np.int32))
        toxic.append(row.toxic)
    return fit(terms, np.array(toxic, np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` of every document; a text without words gets the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([shared.value.score(t) for t in texts], pa.float64())], ["doc_id", "score"])

    return map_texts(docs, rows, "doc_id long, score double")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and 1 where it reaches 0.3.

    Documents whose id falls into the held-out fold teach the model nothing.
    """
    docs, labels = documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(fold("doc_id", 4) != 2)))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
