"""Identify languages by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters in
order.  A document gets such a list too, and each n-gram counts by how far it is
out of place in the profile.  The language with the smallest total wins.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnspark.llm.words import documents, fold, map_texts

#: N-grams in a profile.
TOP = 400
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the text's letter n-grams, and how often each occurs.

    Case is ignored.  Runs of other characters count as one blank, which n-grams of two or
    three may have at either end.
    """
    points = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le", "replace"), "<u4")
    points = np.where(_letters()[points], points, 0).astype(np.uint64)
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]
    one, two = points[points > 0], points[:-1] << np.uint64(21) | points[1:]
    three = two[:-1] << np.uint64(21) | points[2:]
    return np.unique(np.concatenate([one, two, three[points[1:-1] > 0]]), return_counts=True)


def learn_profiles(docs: DataFrame, top: int = TOP) -> dict[str, np.ndarray]:
    """The ``top`` n-gram codes of each ``lang``, most frequent first, counted over all ``docs``.

    Rows without a language are left out.  Only the profiles reach the driver.
    """
    def rows(_: pa.Array, texts: list[bytes], langs: pa.Array) -> pa.RecordBatch:
        langs, names, codes, counts = np.array(langs.to_pylist(), object), [], [], []
        for lang in set(langs):
            found = [grams(t) for t, own in zip(texts, langs) if own == lang]
            code, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            names += [lang] * len(code)
            codes.append(code)
            counts.append(np.bincount(where, np.concatenate([n for _, n in found]), len(code)))
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *codes]).astype(np.int64)
                                                    if not codes else np.concatenate(codes).astype(np.int64)),
             pa.array(np.concatenate(counts).astype(np.int64) if counts else np.zeros(0, np.int64))],
            ["lang", "gram", "n"])

    counts = (map_texts(docs.where("lang is not null"), rows, "lang string, gram long, n long", ("lang",))
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    profiles: dict[str, list[int]] = {}
    for lang, gram in best.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(found, np.uint64) for lang, found in profiles.items()}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], top: int = TOP) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    The score is 1 when all n-grams are in place and 0 when the profile has none of
    them.  A text that is null or has no letter gives ``und`` and 0.  Of languages at
    the same distance the first by name wins.
    """
    names = sorted(profiles)
    codes = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.uint64)
    ranks = np.full((len(codes) + 1, len(names)), top)
    for i, name in enumerate(names):
        ranks[np.searchsorted(codes, profiles[name]), i] = np.arange(len(profiles[name]))

    def predict(text: bytes) -> tuple[str, float]:
        found, counts = grams(text)
        if not len(found) or not names:
            return UNDETERMINED, 0.0
        found = found[np.argsort(-counts, kind="stable")[:top]]
        at = np.searchsorted(codes, found)
        at[codes[np.minimum(at, len(codes) - 1)] != found] = len(codes)
        rank, place = ranks[at], np.arange(len(found))[:, None]
        distance = np.where(rank < top, np.abs(rank - place), top).sum(0)
        best = int(np.argmin(distance))
        return names[best], 1 - float(distance[best]) / (top * len(found))

    def rows(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
        found = [predict(t) for t in texts]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["doc_id", "lang_pred", "score"])

    return map_texts(docs, rows, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language; every fifth document is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = fold("doc_id", 5) == 0
    found = identify(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
