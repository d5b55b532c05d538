"""Large groups of near copies: results of brute force, and work in proportion to the group."""

import random

import pytest

from txnspark.llm import components, ngram_join

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=6)) for i in range(5000)]


def near_copies(n: int, changed: int, seed: int, size: int = 120) -> list[str]:
    """Made-up texts that each differ from one base text in ``changed`` words."""
    rng = random.Random(seed)
    base, out = rng.choices(WORDS, k=size), []
    for _ in range(n):
        text = list(base)
        for at in rng.sample(range(size), changed):
            text[at] = rng.choice(WORDS)
        out.append(" ".join(text))
    return out


def shingles(text: str, size: int) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts: list[str], size: int, percent: int) -> list[int]:
    sets, root = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("percent", [60, 80])
def test_blocks_lose_no_link(spark, monkeypatch, percent):
    """With blocks of 8 sets, most similar texts lie in different blocks; some groups just miss each other."""
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    texts = [t for n in range(9) for t in near_copies(30, n, n)] + near_copies(60, 3, 77, size=40)
    random.Random(1).shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in ngram_join.jaccard_groups(docs, 3, percent).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 3, percent)


def test_visits_grow_with_the_group(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    held = []
    opened = ngram_join._open_blocks

    def count(shingles, placed, visits, *more, **named):
        held[-1] += visits.count()
        return opened(shingles, placed, visits, *more, **named)

    monkeypatch.setattr(ngram_join, "_open_blocks", count)
    for n in (200, 400):
        docs = spark.createDataFrame(list(enumerate(near_copies(n, 1, 5))), "doc_id long, text string")
        signed = ngram_join.sign(docs, 5, 80).cache()
        held.append(0)
        edges = ngram_join.similar_sets(docs, signed, 5, 80)
        assert components.connected_components(edges).select("root").distinct().count() == 1
    assert 0 < held[1] <= 2.5 * held[0] and held[1] <= 400


def test_texts_that_quote_one_passage_rarely_meet(spark, monkeypatch):
    """Two thirds of each made-up text are the same passage, which isn't enough to be similar."""
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rng, found = random.Random(3), []
    passage = rng.choices(WORDS, k=80)
    texts = [" ".join(passage + rng.choices(WORDS, k=40)) for _ in range(300)] + near_copies(20, 2, 9)
    visits = ngram_join._visits
    monkeypatch.setattr(ngram_join, "_visits", lambda *a: found.append(visits(*a).cache()) or found[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.jaccard_groups(docs, 5, 80).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 5, 80)
    assert found and found[0].count() <= len(texts) // 10


def test_similar_sets_have_a_rare_shingle_in_common(spark):
    texts = [t for n in range(12) for t in near_copies(12, n, n % 3)]
    docs = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "doc_id long, text string, shingles string")
    signed = ngram_join.sign(docs, 3, 70).cache()
    name = {r.doc_id: r.set_id for r in signed.collect()}
    keys = {}
    for r in ngram_join.rarest(ngram_join._shingles(docs, signed, signed, 3), 70).collect():
        keys.setdefault(r.set_id, set()).add(r.key)
    sets = [shingles(t, 3) for t in texts]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if name[i] != name[j] and 100 * len(a & b) >= 70 * len(a | b)]
    assert pairs and all(keys[name[i]] & keys[name[j]] for i, j in pairs)
