"""The Merkle manifest against hashing by hand.  All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from searchtrends.llm import merkle

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, path string, tree int, root string, level int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def hash_up(leaves):
    """The root and, for every leaf, its siblings from the bottom up."""
    proofs = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 2, len(leaves))) for i in range(0, len(leaves), 2)]
        for run in runs:
            for n in run:
                for leaf in under[n]:
                    proofs[leaf] += [leaves[m] for m in run if m != n]
        under = [sum((under[n] for n in run), []) for run in runs]
        leaves = [sha(*[leaves[n] for n in run]) for run in runs]
    return leaves[0], proofs


def by_hand(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subs = {g: hash_up([leaf_of(r) for r in groups[g]]) for g in names}
    root, upper = hash_up([subs[g][0] for g in names])
    return sorted((leaf_of(r), subs[g][0], root, "".join(subs[g][1][i] + upper[k]))
                  for k, g in enumerate(names) for i, r in enumerate(groups[g]))


def rows_of(sizes):
    r = random.Random(7)
    ids = r.sample(range(10_000), sum(sizes.values()))
    return [(ids.pop(), g, f"text {r.random()} é", "x", 1, "y", 2) for g, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2}, {None: 1, "a": 1, "é": 5}, {"en": 37, "de": 8, None: 3, "Z": 1}])
@pytest.mark.parametrize("few", [0, 4096])
def test_digests_and_proofs_match_hashing_by_hand(spark, monkeypatch, sizes, few):
    monkeypatch.setattr(merkle, "FEW_NODES", few)
    data = rows_of(sizes)
    made = merkle.build_manifest(spark.createDataFrame(data, SCHEMA).repartition(3), "doc_id", "lang", FIELDS)
    got = made.select(*[merkle.hex_text(F.col(c)) for c in ("leaf", "subroot", "root")],
                      merkle.proof_text(F.col("path")), "verified").collect()
    assert all(r[4] for r in got)
    assert sorted(tuple(r)[:4] for r in got) == by_hand(data)


def test_only_changed_rows_fail(spark):
    data = rows_of({"en": 9, "de": 4})
    changed = F.when(F.col("doc_id") % 2 == 0, merkle.row_digest([F.lit("other")]))
    made = merkle.build_manifest(spark.createDataFrame(data, SCHEMA), "doc_id", "lang", FIELDS, found=changed)
    assert {r.doc_id: r.verified for r in made.collect()} == {r[0]: r[0] % 2 == 1 for r in data}


def test_odd_rows(spark):
    """Nulls, an empty and a long text, a repeated row and a repeated key; then no rows at all."""
    data = [(None, None, None), (1, "en", ""), (2, "en", "word " * 50_000), (3, "en", "same"), (3, "en", "same"),
            (3, "en", "other"), (4, None, None)]
    data = [(*r, "x", 1, "y", 2) for r in data]
    made = merkle.build_manifest(spark.createDataFrame(data, SCHEMA), "doc_id", "lang", FIELDS)
    got = made.select(*[merkle.hex_text(F.col(c)) for c in ("leaf", "subroot", "root")],
                      merkle.proof_text(F.col("path"))).collect()
    assert sorted(map(tuple, got)) == by_hand(data)
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA), "doc_id", "lang", FIELDS).count() == 0
