"""The similarity join against comparing every pair.  All texts are made up."""

import random

import numpy as np
import pytest

from searchtrends.llm import jaccard_join

from .test_corpus_operators import DOCS, brute_components, docs, empty, texts, words


def joined(df, *options):
    return {r[0]: tuple(r)[1:] for r in jaccard_join.joined_sets(df, *options).collect()}


def expected(texts, size, percent):
    return {i: c[:2] for i, c in brute_components(texts, size, percent).items()}


@pytest.mark.parametrize("size,percent", [(5, 80), (1, 60)])
def test_components_match_comparing_all_pairs(docs, texts, size, percent):
    assert joined(docs, size, percent) == expected(texts, size, percent)


def test_links_that_only_the_tree_finds(spark):
    """Many texts share most of their words with each other; few are similar enough."""
    r = random.Random(8)
    page = words(r, 80)
    texts = {}
    for i in range(150):
        own = words(r, 12 + i % 6, 10_000 * (i // 2 + 1))
        texts[i] = " ".join(page + own[:12 + i % 6 - i % 2])
    rows = spark.createDataFrame([(i, t, None, None, 1, None) for i, t in texts.items()], DOCS)
    assert joined(rows, 5, 80) == expected(texts, 5, 80)


def test_similar_sets_of_any_size_share_a_bucket():
    r = np.random.default_rng(2)
    for size in (5, 9, 20, 77, 400, 3000):
        for _ in range(100):
            common = r.integers(0, 2**63, size - size // 9, dtype=np.uint64)
            a, b = (np.concatenate([common, r.integers(0, 2**63, size // 9, dtype=np.uint64)]) for _ in range(2))
            assert np.intersect1d(jaccard_join.bucket_keys(a, 80), jaccard_join.bucket_keys(b, 80)).size


def test_bound_is_never_below_the_overlap():
    r = np.random.default_rng(3)
    for size in (3, 50, 700):
        a, b = (np.unique(r.integers(0, 2 * size, size)).astype(np.uint64) for _ in range(2))
        counts = [jaccard_join.group_counts(s) for s in (a, b)]
        groups = min(map(len, counts))
        most = np.minimum(*[jaccard_join.folded(c, groups) for c in counts]).sum()
        assert most >= np.intersect1d(a, b).size


def test_rows_without_id_text_or_partner(spark, empty):
    rows = [(None, "a b c d e f", None, None, 1, None), (3, "a b c d e f", None, None, 1, None),
            (3, "a b c d e f", None, None, 1, None), (2, "A B\tc d e f", None, None, 1, None), (5, "", None, None, 0, None)]
    got = jaccard_join.joined_sets(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(None, 2, None), (3, 2, 2), (3, 2, 2), (2, 2, 2), (5, 0, 5)], key=repr)
    assert jaccard_join.joined_sets(empty).count() == 0
