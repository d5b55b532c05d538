"""Corpus operators against brute force, exact round trips and built cases."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnspark.llm import (components, decontaminate, exact_dedup, exchange, language, ngram_join, quality,
                          sentencepiece_codec, sharding, token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, keys string, score string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 6))) for _ in range(n)]


def prose(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: plain, copied, changed, empty, null, very long, repeated and without an id."""
    base = words(200, 77)
    texts = [prose(120, i) for i in range(20)]
    texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:190] + words(10, 2)), " ".join(["x", *base])]
    texts += [prose(30, 50) + " " + " ".join(base[40:100]) + " " + prose(30, 51)]
    texts += ["", None, None, "   \n", "one", "One", "two words", "ÄÖ é", "äö é", "a" * 50_000, prose(30_000, 3)]
    rows = [(i, t, "en", "s", "k", "x") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("high", [1, 5, 300, 2**20, 2**47, 2**63])
@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_golomb_round_trip(high, n):
    values = np.sort(np.random.default_rng(n).integers(0, high, n, dtype=np.uint64, endpoint=True))
    assert (exchange.golomb_decode(exchange.golomb_encode(values)) == values).all()


def test_exact_copies(docs, rows):
    normal = [(i, hashlib.sha256((t or "").encode().lower()).hexdigest()) for i, t, *_ in rows]
    keep, size = {}, Counter(s for _, s in normal)
    for i, s in normal:
        keep[s] = max((x for x in (keep.get(s), i) if x is not None), default=None)
    want = sorted((str(i), str(keep[s]), size[s], i == keep[s], s) for i, s in normal)
    got = exact_dedup.exact_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in got) == want


def test_exact_copies_with_a_full_bitmap(docs):
    few = exact_dedup.exact_copies(docs, slot_bits=9)
    assert few.exceptAll(exact_dedup.exact_copies(docs)).isEmpty()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (2, 60)])
def test_jaccard_groups(docs, rows, size, percent):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.jaccard_groups(docs, size, percent).collect()
    assert len(got) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root.get(r.doc_id)) for r in got
               if r.doc_id is not None)


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(5)
    for n in [*range(9, 60), 300, 3000]:
        for percent in (80, 90):
            a = np.sort(rng.integers(0, 2**63, n, dtype=np.uint64))
            b = a.copy()
            while len(np.intersect1d(a, b)) * 100 >= percent * len(np.union1d(a, b)):
                if not np.array_equal(a, b):
                    (x, least), (y, other) = ngram_join.part_keys(a, percent), ngram_join.part_keys(b, percent)
                    assert np.isin(x, y).sum() >= max(1, least, other)
                b[rng.integers(0, n)] = rng.integers(0, 2**63)
                b = np.unique(b)
                n = len(b)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (9, 8), (8, 9)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}, 8: 8, 9: 8}


def test_leaks(spark, docs):
    question, answer = prose(30, 900), prose(8, 901)
    items = spark.createDataFrame([(1, question, answer), (2, "only one question here then", None), (3, None, None),
                                   (4, prose(25, 902), "")], "item_id long, question string, answer string")
    made = [(100, prose(400, 5) + " " + question.upper() + "! " + answer + ". " + prose(300, 6)),
            (101, question), (102, prose(900, 7)), (103, "x " + prose(25, 902)), (104, None)]
    leaks = decontaminate.leaked_items(spark.createDataFrame(made, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(100, 1), (103, 4)}


def plain_leaks(text: str, items: list, least: float = 0.5, overlap: float = 0.6) -> dict:
    """Every item that a passage of ``text`` holds, by scoring all items against all passages."""
    words_of = lambda t: re.findall(r"\w+", (t or "").lower())
    pairs = lambda w: list(zip(w, w[1:])) or [(x, None) for x in w]
    parts = {i: (words_of(q), words_of(a)) for i, q, a in items if words_of(q) or words_of(a)}
    terms = {i: Counter(pairs(q + a)) for i, (q, a) in parts.items()}
    mean = sum(t.total() for t in terms.values()) / len(terms)
    having = Counter(p for t in terms.values() for p in t)
    weight = lambda i, p: (math.log(1 + (len(terms) - having[p] + 0.5) / (having[p] + 0.5)) * terms[i][p] * 2.2
                           / (terms[i][p] + 1.2 * (0.25 + 0.75 * terms[i].total() / mean)))
    longest, words, best = max(len(q) + len(a) for q, a in parts.values()), words_of(text), {}
    for start in range(0, max(1, len(words) - longest), longest) if words else ():
        passage = words[start:start + 2 * longest]
        held = set(zip(passage, passage[1:])) | ({(words[0], None)} if len(words) == 1 else set())
        for i, own in terms.items():
            score = sum(weight(i, p) for p in own if p in held) / sum(weight(i, p) for p in own)
            shares = []
            for part in filter(None, parts[i]):
                n = min(3, len(part))
                known = {tuple(passage[k:k + n]) for k in range(len(passage) - n + 1)}
                runs = {tuple(part[k:k + n]) for k in range(len(part) - n + 1)}
                shares.append(len(runs & known) / len(runs))
            if score >= least and min(shares) >= overlap:
                best[i] = max(score, best.get(i, 0))
    return best


@pytest.mark.parametrize("block", [20_000, 7])
def test_leaks_equal_scoring_everything(spark, monkeypatch, block):
    """Made-up items that share words, whole and changed in the texts; small indexes give the same scores."""
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", block)
    rng, pool = random.Random(9), words(80, 10)
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(1, 25))), " ".join(rng.choices(pool, k=rng.randrange(4))))
             for i in range(40)] + [(90, None, None), (91, "", "!")]
    texts = ["", "one", pool[0]]
    for i in range(60):
        own = (items[i % 40][1] + " " + items[i % 40][2]).split()
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = rng.choice(pool)
        texts.append(" ".join(rng.choices(pool, k=rng.randrange(90)) + own + rng.choices(pool, k=rng.randrange(90))))
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, question string, item_id int")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.leaked_items(
        docs, spark.createDataFrame(items, "item_id long, question string, answer string")).collect()}
    want = {(i, item): score for i, t in enumerate(texts) for item, score in plain_leaks(t, items).items()}
    assert len(want) > 20 and got == pytest.approx(want)


def test_index_search_equals_scoring_every_item():
    rng, pool = random.Random(4), words(60, 8)
    items = [(i, " ".join(rng.choices(pool, k=rng.randrange(3, 20))), "") for i in range(400)]
    index = decontaminate.ItemIndex(items)
    for _ in range(60):
        terms = sorted(rng.sample(range(len(index.terms)), 80))
        score = Counter()
        for t in terms:
            for n, s in zip(index.where[t], index.share[t]):
                score[n] += s
        for least in (0.1, 0.3):
            assert dict(index.search(terms, least)).keys() == {n for n, s in score.items() if s >= least}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 97, 1000, 4099])
def test_permutation_is_complete_and_inverts(spark, n):
    p = spark.range(n).withColumn("p", sharding.permute(F.col("id"), n, 3))
    got = p.withColumn("back", sharding.permute(F.col("p"), n, 3, forward=False)).collect()
    assert sorted(r.p for r in got) == list(range(n)) and all(r.back == r.id for r in got)


def test_tokens_equal_the_sentencepiece_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL)
    codec, library = sentencepiece_codec.Codec.load(path), SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    parts = [*"abcdeth  \n\té漢字▁😀ß<>0x41", "the", "  ", "\x00", "<0x41>", "</s>", "\r\n", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    texts += [" " * n + t for n in range(40) for t in ("", "a", "漢")] + ["a" * 20_000, " " * 5000, prose(5000, 1)]
    for text, ids in zip(texts, library.encode(texts)):
        own = codec.encode(text)
        assert own.tolist() == ids and codec.decode(own) == library.decode(ids)


def test_token_counts_equal_greedy_splitting():
    pieces = {"_a", "_ab", "_abcd", "b", "bc", "c", "cde", "d", "_", "dd"}
    automaton, rng = token_counts.Automaton(sorted(pieces)), random.Random(2)

    def greedy(word: str) -> int:
        n = 0
        while word:
            size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
            if not size:
                return 1
            word, n = word[size:], n + 1
        return n

    for _ in range(3000):
        word = "_" + "".join(rng.choices("abcde", k=rng.randrange(9)))
        assert automaton.count(word) == greedy(word), word


def test_languages(spark):
    # Made-up languages with letters of their own.
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "äöüßg"}
    make = lambda kind, i: " ".join("".join(random.Random(f"{kind}{i}{k}").choices(kinds[kind], k=5)) for k in range(40))
    rows = [(i * 3 + n, make(kind, i), kind) for i in range(20) for n, kind in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40"))
    more = docs.union(spark.createDataFrame([(900, None, None), (901, "12 !", "aa")], docs.schema))
    got = {r.doc_id: r.lang_pred for r in language.identify(more, profiles).collect()}
    assert got == {i: kind for i, _, kind in rows} | {900: "und", 901: "und"}


def test_rules_find_shouting(spark):
    rows = [(i, prose(50, i).upper() if i % 3 == 0 else prose(50, i)) for i in range(150)]
    measured = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labelled = measured.withColumn("good", (F.col("doc_id") % 3 != 0).cast("int"))
    model = quality.fit_rules(labelled.where("doc_id < 100"), "good")
    held_out = labelled.where("doc_id >= 100").select("good", model.score().alias("score")).collect()
    assert model.rules and all((r.score > 0.5) == (r.good == 1) for r in held_out)
    assert quality.fit_rules(labelled.where("good = 1"), "good").rules == []


def test_pairs_of_terms_matter():
    """Made-up labels: toxic only where both words meet, which no sum of single weights tells."""
    rng, texts, labels = random.Random(6), [], []
    for i in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        texts.append(f"{'qqq' if a else 'rrr'} {'sss' if b else 'ttt'} {rng.choice(['u', 'v', 'w'])}".encode())
        labels.append(float(a == b))
    terms = [np.concatenate([toxicity.word_terms(w) for w in toxicity.text_words(t)]) for t in texts]
    model = toxicity.fit(terms[:900], np.array(labels[:900]), least=5, epochs=40, decay=1e-4)
    right = [(model.score(t) > 0.5) == (y > 0.5) for t, y in zip(texts[900:], labels[900:])]
    assert np.mean(right) > 0.95 and 0 <= model.score(b"") <= 1


def test_few_labels_teach_rare_terms(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic in (0, 1)")
    got = toxicity.score_documents(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in got if r.toxic == 1]
    assert np.mean(toxic) >= 0.5 and np.mean([r.predicted for r in got if r.toxic == 0]) < 0.05
