"""Vector codes against the same rounds in plain Python."""

import random
from math import floor, inf, nan

import numpy as np
import pytest

from txnspark.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(rows, parts, entries, rounds):
    """``(vec_id, indexes, error)`` of the usable rows, and the codebooks."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and abs(x) < inf for x in r[1])), key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = [[tuple(floor(1024 * x) for x in v[p * size:p * size + size]) for p in range(parts)] for _, v, *_ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, v: min(range(len(books[p])), key=lambda e: (distance(v, books[p][e]), e))
    for _ in range(rounds):
        chosen = [[near(p, v[p]) for p in range(parts)] for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                if own := [v[p] for v, c in zip(cut, chosen) if c[p] == e]:
                    books[p][e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = [[near(p, v[p]) for p in range(parts)] for v in cut]
    errors = [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)]
    return [(r[0], "".join(f"{i:02x}" for i in c), e) for r, c, e in zip(kept, codes, errors)], books


@pytest.mark.parametrize("high", [0.01, 1.0, 900.0])
def test_codes_equal_plain_rounds(spark, high):
    rng = random.Random(high)
    value = lambda: float(np.float32(rng.uniform(-high, high)))
    rows = [(i, [value() for _ in range(8)], i % 3) for i in range(300)]
    rows += [(400 + i, rows[i % 7][1], None) for i in range(40)]  # repeated vectors
    rows += [(-5, None, 1), (-4, [nan] * 8, 1), (-3, [inf] + [0.0] * 7, 1), (-2, [None] + [0.0] * 7, 1), (-1, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(4)
    want, want_books = plain_codes(rows, 4, 20, 3)
    books = vector_codes.learn_codebooks(vectors, 4, 20, 3)
    assert books.tolist() == [list(map(list, b)) for b in want_books]
    got = vector_codes.encode_vectors(vectors, books, "label").collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == want


def test_odd_vectors(spark):
    """Huge components, another length, a missing id and an empty table."""
    rows = [(1, [1e30, -1e30, 0.0, 1.0], 1), (None, [1.0] * 4, None), (2, [1.0] * 8, 1), (3, [1.0] * 3, 1)]
    vectors = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    books = vector_codes.learn_codebooks(vectors)
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(vectors, books).collect()}
    assert got == {1: ("00000000", 0), None: ("01010100", 0)}
    none = vectors.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).count() == 0


def test_label_errors(spark, odd):
    got = vector_codes.compressed_vectors(spark, odd).collect()
    vectors = {r.vec_id: r for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    sums = {}
    for r in got:
        sums[vectors[r.vec_id].label] = sums.get(vectors[r.vec_id].label, 0) + r.error
    assert got and all(r.label_error == sums[vectors[r.vec_id].label] for r in got)
    want, _ = plain_codes([(i, r.embedding) for i, r in vectors.items()], 4, 256, 4)
    assert sorted((r.vec_id, r.code, r.error) for r in got) == want
