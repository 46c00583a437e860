import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from searchtrends.operators import sentiment as S
from searchtrends.operators.posts import text_validation

from .conftest import rows

# A small lexicon made up for these tests.
TEST_LEXICON = [("love", 1), ("great", 1), ("like", 1), ("good", 1),
                ("bad", -1), ("hate", -1), ("awful", -1)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return S.Lexicon(spark.createDataFrame(TEST_LEXICON, "term string, weight int"))


@pytest.fixture(scope="module")
def joined_lexicon(spark):
    return S.Lexicon(spark.createDataFrame(TEST_LEXICON, "term string, weight int"), max_broadcast=0)


def posts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")


@pytest.mark.parametrize("text,label", [
    ("I played football in the sun twice because I like it.", "POSITIVE"),
    ("I hate sports.", "NEGATIVE"),
    ("I am reading a book", "NEUTRAL"),
    ("I love it. I hate it.", "POSITIVE"),
    ("Good. I hate the long queue.", "NEGATIVE"),
    ("LOVE love Love great GOOD like!", "POSITIVE"),
])
def test_main_sentiment_examples(spark, lexicon, joined_lexicon, text, label):
    for lex in (lexicon, joined_lexicon):
        got = S.main_sentiment(posts(spark, [text]), lex).first()
        assert got.label == label


def test_unusable_texts_rejected(spark, lexicon):
    df = posts(spark, [None, "", "  \t\n", "​", "ok."])
    assert rows(text_validation(df), "post_id", "reason") == [
        (0, "null"), (1, "empty"), (2, "blank"), (3, None), (4, None)]
    assert S.main_sentiment(df, lexicon).count() == 2
    with pytest.raises(Exception, match="rejected text"):
        S.valid_texts(df, strict=True).collect()


def test_sentences_and_longest(spark):
    df = posts(spark, ["Hi!! There... ok?\nNext line", "  lead. x.y z  ", "Wait...what? Yes!? no"])
    got = rows(S.sentence_rows(df))
    assert got == [(0, 0, "Hi!!"), (0, 1, "There..."), (0, 2, "ok?"), (0, 3, "Next line"),
                   (1, 0, "lead."), (1, 1, "x.y z"),
                   (2, 0, "Wait...what?"), (2, 1, "Yes!?"), (2, 2, "no")]
    longest = rows(S.longest_sentences(df))
    assert longest == [(0, 3, "Next line", 9), (1, 0, "lead.", 5), (2, 0, "Wait...what?", 12)]


def test_emoji_counts_one_code_point(spark):
    df = posts(spark, ["\U0001F600\U0001F600\U0001F600. abcd"])
    assert S.longest_sentences(df).first().sentence == "\U0001F600\U0001F600\U0001F600."


WS = " \t\n\x0b\x0c\r"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab.!? \t\n#é​")), max_size=40),
                min_size=1, max_size=30))
def test_sentences_rebuild_the_text(spark, texts):
    df = posts(spark, texts)
    got = {}
    for r in S.sentence_rows(df).collect():
        got.setdefault(r.post_id, []).append((r.pos, r.sentence))
    for i, t in enumerate(texts):
        joined = "".join(s for _, s in sorted(got.get(i, [])))
        assert re.sub(f"[{WS}]", "", joined) == re.sub(f"[{WS}]", "", t)


def test_lexicon_paths_agree(spark, lexicon, joined_lexicon):
    texts = ["love love hate", "nothing here", "Awful, BAD! good?", "", "like" * 3]
    df = posts(spark, texts)
    a = rows(S.scored(df, lexicon, "text", ["post_id"], clamp=False), "post_id", "score")
    b = rows(S.scored(df, joined_lexicon, "text", ["post_id"], clamp=False), "post_id", "score")
    assert a == b == [(0, 3), (1, 2), (2, 1), (3, 2), (4, 2)]


def test_a_lone_mark_ends_a_sentence(spark):
    from searchtrends.functions import text as T
    cases = {"Wow! ! ok": ["Wow!", "!", "ok"], ". Hello world.": [".", "Hello world."],
             "hmm . . . ok": ["hmm .", ".", ".", "ok"], "...so? yes": ["...so?", "yes"]}
    df = spark.createDataFrame([(k,) for k in cases], "text string").select(
        "text", F.expr(f"transform(regexp_extract_all(text, r'{T.SENTENCE_PATTERN}', 0), s -> trim(s))").alias("s"))
    assert {r["text"]: r["s"] for r in df.collect()} == cases
