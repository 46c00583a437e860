"""Vector codes against plain whole-number arithmetic.  All vectors are made up."""

import math
import random

import numpy as np
import pytest

from searchtrends.llm import queries, vector_codes
from searchtrends.llm.totals import with_group_total

SCHEMA = "vec_id long, label int, embedding array<double>, code string, place int"


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def by_hand(vectors, scale, parts, entries, rounds):
    """Codes, errors and codebooks by Python's unbounded integers."""
    length = len(vectors[0]) // parts
    cut = [[[math.floor(scale * x) for x in v[p * length:(p + 1) * length]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def index(p, own):
        return min(range(len(books[p])), key=lambda e: (distance(own, books[p][e]), e))

    for _ in range(rounds):
        new = []
        for p in range(parts):
            nearest = [index(p, v[p]) for v in cut]
            members = [[v[p] for v, n in zip(cut, nearest) if n == e] for e in range(len(books[p]))]
            new.append([[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])])
        books = new
    codes = [[index(p, v[p]) for p in range(parts)] for v in cut]
    return codes, [sum(distance(v[p], books[p][e]) for p, e in enumerate(c)) for v, c in zip(cut, codes)], books


@pytest.mark.parametrize("spread", [1, 2.0**21, 2.0**40])
def test_codes_match_whole_number_arithmetic(spark, spread):
    """Also where components are so large that they need several limbs."""
    r = random.Random(3)
    centres = [[r.uniform(-spread, spread) for _ in range(8)] for _ in range(5)]
    vectors = [[x + r.uniform(-1, 1) for x in centres[i % 5]] for i in range(60)]
    rows = spark.createDataFrame([(i, 0, v, "old", i) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    codes, errors, expected = by_hand(vectors, 256, 4, 6, 2)
    books = vector_codes.train_codebooks(rows, "vec_id", "embedding", parts=4, entries=6)
    assert books.tolist() == expected
    got = sorted(vector_codes.encode(rows, "embedding", books).select("vec_id", "code", "error", "place").collect())
    assert [list(r.code) for r in got] == codes
    assert [r.error for r in got] == errors
    assert [r.place for r in got] == list(range(60))


def test_products_are_exact_beyond_floating_point():
    r = random.Random(5)
    a = np.array([[r.randrange(-2**30, 2**30) for _ in range(7)] for _ in range(9)])
    assert vector_codes.exact_products(a, a).tolist() == [
        [sum(int(x) * int(y) for x, y in zip(u, v)) for v in a] for u in a]


def test_too_distant_vectors_are_an_error():
    with pytest.raises(ValueError):
        vector_codes.nearest(np.array([[2**40]]), np.array([[0]]))
    index, d = vector_codes.nearest(np.array([[2**40]]), np.array([[-2**40], [2**40 - 3]]))
    assert (index.tolist(), d.tolist()) == ([1], [9])


def test_query_leaves_out_unusable_vectors(spark, tmp_path):
    r = random.Random(9)
    data = [(i, i % 3 or None, [r.gauss(0, 1) for _ in range(32)]) for i in range(40)]
    data += [(39, 7, data[0][2])]  # a repeated id
    bad = [(100, 1, None), (101, 1, [None] * 32), (102, None, [math.nan] * 32), (103, 2, [math.inf] + [0.0] * 31)]
    for name, rows in (("some", data + bad), ("none", bad)):
        spark.createDataFrame([(*v, "old", 1) for v in rows], SCHEMA).select(
            "vec_id", "embedding", "label", "code").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
    got = queries.embedding_codes(spark, f"{tmp_path}/some").collect()
    order = sorted(data, key=lambda v: (v[0], v[2]))
    codes, errors, _ = by_hand([v[2] for v in order], 256, 16, 64, 2)
    totals = {}
    for v, e in zip(order, errors):
        totals[v[1]] = totals.get(v[1], 0) + e
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted(
        (v[0], bytes(c).hex(), e, totals[v[1]]) for v, c, e in zip(order, codes, errors))
    assert queries.embedding_codes(spark, f"{tmp_path}/none").count() == 0


def test_totals_of_large_and_small_groups(spark, monkeypatch):
    monkeypatch.setattr("searchtrends.llm.totals.LARGE_GROUP", 4)
    keys = [None] * 10 + ["a"] * 5 + ["b", "c", "c"]
    got = with_group_total(spark.createDataFrame([(k, 1) for k in keys], "k string, v int"), "k", "v", "total")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(k, 1, keys.count(k)) for k in keys], key=repr)
