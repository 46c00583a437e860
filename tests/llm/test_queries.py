"""The corpus queries over whole small tables: their columns, folds, thresholds and digests."""

import hashlib
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from searchtrends.llm import bpe, queries
from searchtrends.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, base):
    rows = read_table(spark, base, "documents").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def answers(df, texts, *columns):
    """One row for each document, by id, with at least the named columns."""
    assert set(columns) <= set(df.columns)
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    return {r["doc_id"]: r for r in rows}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def blank_words(text):
    return len(text.encode().split())


@pytest.mark.parametrize("query, least", [(queries.document_quality, 0.3), (queries.document_toxicity, 0.5)])
def test_scores_have_folds_and_thresholds(spark, base, texts, query, least):
    for i, r in answers(query(spark, base), texts, "held_out", "score", "predicted").items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least)


def test_token_digests_equal_those_of_the_tokenizer_library(spark, base, texts):
    tokens = bpe.Ranks.read(bpe.rank_file()).tokens
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for i, r in answers(queries.document_tokens(spark, base), texts, "n_tokens").items():
        ids = library.encode_ordinary(texts[i])
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (
            len(ids), sha256(" ".join(map(str, ids))), sha256(texts[i]))


def test_edited_texts_take_the_beginning_of_the_next(spark, base, texts):
    ids = sorted(texts)
    found = answers(queries.document_fingerprints(spark, base), texts, "near_edited", "near_next")
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[i], len(texts[i]) // 4
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == sha256(text[:len(text) - cut] + texts[after][:cut])
        assert found[i]["near_next"] == pytest.approx(
            1 - bin(int(found[i]["fingerprint"], 16) ^ int(found[after]["fingerprint"], 16)).count("1") / 64)
    assert len({r["fingerprint"] for r in found.values()}) > len(texts) / 2


def test_mix_takes_no_document_more_than_three_times(spark, base, texts):
    found = answers(queries.source_mix(spark, base), texts, "source_size", "target", "taken")
    for i, r in found.items():
        assert r["size"] == blank_words(texts[i]) and 0 <= r["taken"] <= 3 * r["size"]
    assert sum(r["taken"] for r in found.values()) == pytest.approx(sum(r["size"] for r in found.values()), rel=0.02)


def test_copies_are_named_by_their_least_document(spark, base, texts):
    for query in (queries.document_copies, queries.similar_documents):
        found = answers(query(spark, base), texts, "n_shingles", "component_id")
        for i, r in found.items():
            assert r["component_id"] <= i and found[r["component_id"]]["component_id"] == r["component_id"]
    same = {}
    for i in sorted(texts):
        if texts[i].split():
            assert found[i]["component_id"] == found[same.setdefault(texts[i], i)]["component_id"]


def test_likelihoods_have_their_fold_and_counts(spark, base, texts):
    found = answers(queries.text_likelihood(spark, base), texts, "n_known", "base_score", "score")
    train = 0
    for i, r in found.items():
        held_out = zlib.crc32(str(i).encode()) % 7 == 2
        assert (r["held_out"], r["n_tokens"]) == (held_out, blank_words(texts[i]) + 1)
        assert r["n_known"] <= r["n_tokens"] and (held_out or r["n_known"] == r["n_tokens"])
        train += 0 if held_out else r["n_tokens"]
    assert {r["train_tokens"] for r in found.values()} == {train}


def test_nearest_vectors_equal_brute_force(spark, base):
    vectors = {r["vec_id"]: [int(64 * x // 1) for x in r["embedding"]] for r in
               read_table(spark, base, "embeddings").select("vec_id", "embedding").collect()}
    expected = set()
    for q in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)}
    got = queries.nearest_vectors(spark, base).select("query_id", "rank", "vec_id", "score").collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_page_rules_decide_before_the_method(spark, base):
    rows = queries.page_verdicts(spark, base).collect()
    assert len(rows) == read_table(spark, base, "pages").count()
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    for r in rows:
        fits = [x for x in rules if ("." + r["host"]).endswith("." + x.split("/")[0])
                and r["path"].startswith(x[x.index("/"):])]
        assert r["rule"] == max(fits, key=len, default=None)
        assert r["verdict"] in ((rules[r["rule"]],) if r["rule"] else ("allow", "block"))


def test_pipeline_encodes_what_its_stages_keep(spark, base, texts):
    got = corpus_pipeline.run(spark, base)
    kept = got.select("doc_id", F.size("ids").alias("n"), "n_tokens").collect()
    assert kept and {r["doc_id"] for r in kept} < set(texts)
    assert all(r["n"] == r["n_tokens"] for r in kept)
