"""Corpus operators against brute force, exact round trips and held-out rows.  All texts are made up."""

import hashlib
import random
import re
import uuid
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from searchtrends.llm import (attention_lm, bit_slices, bpe, mixing, near_dedup, quality, sharding,
                              simhash, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(r, n, start=0):
    return [f"w{r.randrange(start, start + 400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    out = {}
    for k in range(12):  # groups of edited copies, chained: each copy edits the one before
        base = words(r, 60 + 10 * k)
        for c in range(5):
            out[len(out) * 3] = " ".join(base)
            base = list(base)
            for _ in range(r.randrange(3)):
                base[r.randrange(len(base))] = f"edit{r.random()}"
    passage = words(r, 50)
    for k in range(30):  # a passage that many texts share without being copies
        out[len(out) * 3] = " ".join(passage + words(r, 6 + k % 9, 1000))
    odd = [None, "", " \n", "One", "one", "one two", "One\tTWO", "É é", "x " * 5000, "one two three"]
    out.update({1000 + i: t for i, t in enumerate(odd)})
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, f"s{i % 4}" if i % 5 else None, len(t or ""), "old")
                                  for i, t in texts.items()], DOCS)


def test_pipeline_stages_keep_columns_with_any_name(docs):
    names = ["size", "target", "Taken", "_key", "_range", "_again", "_pass", "column 0"]
    rows = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.mix):
        out = stage(None, rows, "")
        assert out.columns == rows.columns
        found = out.select("doc_id", *names).distinct().collect()
        assert found and all(r[n] == f"{n}{r.doc_id}" for r in found for n in names)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def brute_components(texts, size, percent):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, texts, size, percent):
    got = {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicates(docs, size, percent).collect()}
    assert got == brute_components(texts, size, percent)


def test_rare_shingle_join_loses_no_similar_pair(spark):
    r = random.Random(1)
    sets = {}
    for i in range(60):
        common = set(range(40))
        sets[i] = sorted({x for x in common if r.random() < 0.95} | {1000 + r.randrange(30) for _ in range(4)})
    df = spark.createDataFrame([(i, s, i) for i, s in sets.items()], "id long, shingles array<long>, part long")
    found = {tuple(sorted(x)) for x in near_dedup._sharing_rare(df, 85).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len({*sets[a]} & {*sets[b]})
               >= 85 * len({*sets[a]} | {*sets[b]})}
    assert similar and similar <= found


def test_tokens_equal_the_library_and_round_trip(docs, texts):
    ranks = bpe.Ranks.read(bpe.rank_file())
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(ranks.tokens)})
    got = {r["doc_id"]: r for r in bpe.encode_documents(docs, bpe.rank_file(), decode=True).collect()}
    assert len(got) == len(texts)
    for i, t in texts.items():
        assert got[i]["ids"] == library.encode_ordinary(t or "")
        assert bytes(got[i]["decoded"]) == (t or "").encode()
    r = random.Random(2)
    parts = ["a", "aa", "the", " ", "\n", "é", "中", "😀", "1", "'s", "!!", "\x1c", "\xa0", "\0", "re"]
    many = ["".join(r.choices(parts, k=r.randrange(40))) for _ in range(3000)] + ["a" * 3001]
    for t, ids in zip(many, bpe.Encoder(ranks).encode(many)):
        assert ids.tolist() == library.encode_ordinary(t)


def test_top_inner_products_match_brute_force(spark):
    r = np.random.default_rng(3)
    x = r.normal(0, 0.4, (300, 9)).round(1)  # rounding makes ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 9), (903, [None] * 9), (904, [float("inf")] * 9)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {(a, b): (c, d) for a, b, c, d in
           bit_slices.top_inner_products(df, F.col("vec_id") % 20 == 0, k=7).collect()}
    z = np.floor(64 * x).astype(int)
    for q in range(0, 300, 20):
        best = sorted((-int(z[q] @ z[i]), i) for i in range(300) if i != q)[:7]
        assert [got[q, k + 1] for k in range(7)] == [(i, -s) for s, i in best]
    assert len(got) == 15 * 7


def test_inner_products_of_large_components_and_empty_vectors(spark, monkeypatch):
    """Several blocks of rows and of queries."""
    monkeypatch.setattr(bit_slices, "BLOCK_ROWS", 9)
    monkeypatch.setattr(bit_slices, "QUERY_ROWS", 3)
    r = np.random.default_rng(5)
    z = r.integers(-2**27, 2**27, (40, 4))
    z[3] = 0
    z[7, 2] = 2**31
    rows = [(i, [] if i == 3 else (v / 64).tolist()) for i, v in enumerate(z)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = bit_slices.top_inner_products(df, F.col("vec_id") % 4 == 3, k=5).collect()
    expected = []
    for q in range(3, 40, 4):
        best = sorted((-sum(int(a) * int(b) for a, b in zip(z[q], z[i])), i) for i in range(40) if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    with pytest.raises(OverflowError):
        bit_slices.SlicedIndex(np.array([[2**40], [5]])).best(np.array([2**40]), 1)


def test_mix_meets_targets_and_cuts_texts(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1)).cache()
    rows = mixed.select("source", "size", "source_size", "target", "taken", "text").collect()
    total = sum(r["size"] for r in rows)
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in rows)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    for s, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert sum(r["taken"] for r in rows if r["source"] == s) == round(target)
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    out = mixing.mixed_texts(mixed)
    assert out.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in out.collect()) == sum(r["taken"] for r in rows)


def test_fingerprints_of_edited_and_next_texts(docs, texts):
    rows = {r["doc_id"]: r for r in simhash.edited_fingerprints(docs).collect()}
    ids = sorted(texts)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        a, b = texts[i] or "", texts[after] or ""
        edited = a[:len(a) - len(a) // 4] + b[:len(a) // 4]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        differ = bin(int(rows[i]["fingerprint"], 16) ^ int(rows[after]["fingerprint"], 16)).count("1")
        assert rows[i]["near_next"] == 1 - differ / 64


def test_block_tables_find_every_close_pair(spark):
    r = random.Random(8)
    base = [r.getrandbits(63) for _ in range(40)]
    values = base + [b ^ sum(1 << k for k in r.sample(range(63), r.randrange(1, 6))) for b in base]
    df = spark.createDataFrame([(v,) for v in values + values[:5]], "fingerprint long")
    got = {tuple(x) for x in simhash.close_fingerprints(df, 3).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and bin(a ^ b).count("1") <= 3}


def test_lookup_table_is_even_and_stable(docs):
    names = [f"n{i}" for i in range(9)]
    full, fewer = sharding.slot_owners(names, 997), sharding.slot_owners(names[:-1], 997)
    sizes = np.bincount(full)
    assert sizes.max() - sizes.min() <= 1
    assert sum(a != b for a, b in zip(full, fewer) if a != 8) < 997 * 0.1
    placed = sharding.place_rows(docs, F.col("doc_id"), names, 997).collect()
    assert all(r["shard"] == names[full[r["slot"]]] for r in placed)
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 1000)


def test_urls_are_split_and_judged(spark):
    urls = {1: ("http://A.b.Example.com/de/x?y#z", "a.b.example.com", "/de/x", "example.com/de/"),
            2: ("https://k.net", "k.net", "", None), 3: ("https://k.net/", "k.net", "/", "net/"),
            4: ("x://example.net/en/?", "example.net", "/en/", "example.net/en/"),
            5: (None, "", "", None), 6: ("mailto:x", "", "", None), 7: ("a://b#c://d/e", "b", "", None),
            8: ("http://m.org/fr/2", "m.org", "/fr/2", "org/fr/")}
    df = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    rows = {r["page_id"]: r for r in url_filter.judge_urls(df, rules).collect()}
    for i, (_, host, path, rule) in urls.items():
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] == dict(rules).get(rule, rows[i]["verdict"]) in ("allow", "block")


def test_rare_verdicts_are_learned(spark):
    urls = [f"http://a.net/x/{i}" for i in range(2000)] + [f"http://b.org/bad/{i}?q" for i in range(8)]
    df = spark.createDataFrame(list(enumerate([*urls, "http://c.com/bad/9?q"])), "page_id long, url string")
    rows = url_filter.judge_urls(df, [("net/", "allow"), ("org/", "block")], sample=20, trees=2).collect()
    assert all(r["p_block"] is not None for r in rows)
    assert rows[-1]["rule"] is None and {r["page_id"]: r["verdict"] for r in rows}[2008] == "block"


def test_trees_judge_by_the_text_of_a_url_where_nothing_else_tells(spark):
    """Every URL has a folder of its own, and both verdicts share one host; only digits tell them apart."""
    def url(i: int, bad: bool) -> str:
        name = hashlib.md5(f"{i}{bad}".encode()).hexdigest().translate(str.maketrans("0123456789", "ghijklmnop"))
        return "/" + ("1" if bad else "a") + (name[:4] + "73910462" if bad else name[:12]) + "/x"
    pages = [f"http://{'ruled' if i < 200 else 'new'}.com{url(i, i % 2 == 1)}" for i in range(300)]
    rules = [("ruled.com/1", "block"), ("ruled.com/a", "allow")]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rows = url_filter.judge_urls(df, rules, trees=5).where("rule IS NULL").collect()
    assert len(rows) == 100
    assert sum((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in rows) >= 95


def test_features_cover_whole_urls(spark):
    url = "http://a.net/?" + "a=b&" * 1000 + "c=1#d"
    f = url_filter.lexical_features(F.col("url"), F.lit("a.net"), F.lit("/"))
    row = spark.createDataFrame([(url,)], "url string").select(*[c.alias(n) for n, c in f.items()]).first()
    assert (row["parameters"], row["fragment"], row["digit_ratio"]) == (1001, 1, 1 / len(url))


def test_copies_without_an_id_of_their_own_are_dropped(spark):
    r = random.Random(5)
    a, b, c, d = (" ".join(words(r, 40)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (2, c), (None, c), (None, d), (None, d), (3, b)]
    df = spark.createDataFrame([(i, t, None, None, len(t), None) for i, t in rows], DOCS)
    out = corpus_pipeline.drop_copies(spark, df, "")
    assert out.columns == df.columns
    assert sorted(x["text"] for x in out.collect()) == sorted([a, b, c, d])


def test_classifiers_separate_unseen_documents(spark):
    r = random.Random(6)
    rows = []
    for i in range(400):
        w, bad, toxic = words(r, 80), i % 4 == 0, i % 4 == 1
        if bad:
            w[20:] = [x.upper() + "!!" for x in w[20:]]
        if toxic:  # invented insults of one stem, and a plain one
            w[r.randrange(80)] = "zorkel" + r.choice(["ta", "mi", "no"])
            w[r.randrange(80)] = "idiot"
        rows.append((i, " ".join(w), int(not bad), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = df.where("doc_id < 300").drop("text")
    good = quality.score_quality(df, quality.fit_quality(df, labels)).where("doc_id >= 300").collect()
    assert all((x["score"] >= 0.5) == (x["quality"] == 1) for x in good)
    rude = toxicity.score_toxicity(df, toxicity.fit_toxicity(df, labels)).where("doc_id >= 300").collect()
    assert all((x["score"] >= 0.5) == (x["toxic"] == 1) for x in rude)


def test_language_model_scores_every_text(docs, texts):
    rows = {r["doc_id"]: r for r in
            attention_lm.score_texts(docs, F.col("doc_id") % 7 == 2, bpe.rank_file()).collect()}
    train = [(t or "").lower().split() for i, t in texts.items() if i % 7 != 2]
    seen = {}
    for w in train:
        for x in [*w, None]:
            seen[x] = seen.get(x, 0) + 1
    n, v = sum(seen.values()), len(seen)
    for i, t in texts.items():
        own = [*(t or "").lower().replace("É", "É").split(), None] if i != 1007 else None
        if own:
            assert rows[i]["base_score"] == pytest.approx(
                sum(np.log10((seen.get(x, 0) + 1) / (n + v + 1)) for x in own), rel=1e-3)
            assert rows[i]["n_tokens"] == len(own)
        assert np.isfinite(rows[i]["score"]) and rows[i]["score"] < 0


def test_language_model_scores_rows_without_or_with_repeated_id(spark):
    rows = [(1, "a b"), (1, "a b c"), (None, "a"), (2, None)]
    got = attention_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 2,
                                   bpe.rank_file()).select("doc_id", "held_out", "n_tokens", "n_known").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, False, 3, 3), (1, False, 4, 4), (2, True, 1, 1), (None, True, 2, 2)]


def test_language_model_leaves_no_copies_of_itself_on_disk(spark):
    def held() -> int:
        return sum(f.stat().st_size for f in Path(spark.sparkContext._temp_dir).rglob("*") if f.is_file())

    before = held()
    scored = attention_lm.score_texts(spark.createDataFrame([(1, "a b"), (2, "b")], "doc_id long, text string"),
                                      F.lit(False), bpe.rank_file())
    assert held() - before < 5e6  # one copy takes over 10 MB
    assert scored.count() == 2


def test_windows_score_every_id_once():
    model = attention_lm.AttentionModel(np.ones(300), np.zeros(300, int), np.zeros(300, int))
    for n in (1, 15, 16, 17, 100):
        rows = model.windows(np.arange(n))
        scored = rows[:, attention_lm.WINDOW // 2 + 1:].ravel()
        assert scored[scored < model.classes].tolist() == model.of_id[:n].tolist()


def test_order_of_rare_ids_counts():
    n, a, b = 300, 250, 260  # neither is among the frequent ids
    model = attention_lm.AttentionModel(np.arange(n, 0, -1), np.zeros(n, int), np.zeros(n, int))
    text = np.array([a, a, b, b] * 40)
    model.fit(np.concatenate([model.windows(text)] * 200))
    usual, swapped = model.log10_likelihoods([text, np.array([a, b, a, b] * 40)])
    assert usual > swapped + 1
    after = [model.log_probabilities(model._attend(model.windows(text)[2:3, :-1])[-1][0, -1:], np.array([i]))[0]
             for i in range(n)]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-3)


def test_training_windows_come_from_anywhere_in_long_texts(spark):
    tokens, frequent = bpe.Ranks.read(bpe.rank_file()).tokens, [b"early", b"late"]
    ids, n = attention_lm.SubwordIds(tokens, frequent), len(tokens) + 3
    model = attention_lm.AttentionModel(np.ones(n), np.zeros(n, int), np.zeros(n, int))
    lessons = model.lessons(ids.of(pa.array(["early " * 3000 + "late " * 3000])) * 8)
    follows = np.bincount(lessons[:, 1:].ravel(), minlength=n + 1)[model.of_id]
    assert follows[-3:].tolist() == [8, 8 * 3000, 8 * 3000] and not follows[:-3].any()


def test_words_have_the_same_ids_together_and_alone():
    tokens = bpe.Ranks.read(bpe.rank_file()).tokens
    found = ["zorkelta", "été", "", "a\u00a0b", "\u00a0b", "b\u3000", "x\x1fy", "don't", "--", "日本"]  # made up
    words = [w.encode() for w in found]
    together, alone = attention_lm.SubwordIds(tokens, [b"--"]), attention_lm.SubwordIds(tokens, [b"--"])
    together.meet(words)
    assert words[0] in together and [together[w] for w in words] == [alone[w] for w in words]


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    outputs = [near_dedup.near_duplicates(empty), bpe.encode_documents(empty, bpe.rank_file()),
               mixing.mixed_texts(mixing.mix_sources(empty, (1, 2))), simhash.edited_fingerprints(empty),
               sharding.place_rows(empty, F.col("doc_id"), ["a"]), url_filter.judge_urls(pages, [("a/", "block")]),
               bit_slices.top_inner_products(vectors, F.col("vec_id") > 0),
               quality.score_quality(empty, quality.fit_quality(empty, labels)),
               toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
               attention_lm.score_texts(empty, F.lit(False), bpe.rank_file())]
    assert [x.count() for x in outputs] == [0] * len(outputs)
