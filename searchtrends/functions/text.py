"""Text expressions: words, hashtags, sentences and letter tokens.

White space throughout is the ASCII set: space, tab, line feed, vertical tab,
form feed and carriage return.  That is exactly Java's ``\\s``, so the patterns
below mean the same on every executor.  Zero-width and no-break spaces are
ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence starts at a non-white-space character and runs to the first run
# of '.', '!' or '?' followed by white space or the end of the text, or else to
# the end of the text.  Trailing white space is trimmed afterwards.
SENTENCE_PATTERN = r"(?s)(?=\S).*?(?:[.!?]+(?=\s|\z)|\z)"
TRAILING_SPACE = r"\s+\z"
LETTER_RUN = r"\p{L}+"


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only white space."""
    return text.isNull() | ~text.rlike(r"\S")


def text_reject_reason(text: Column) -> Column:
    """'null', 'empty', 'blank' or null (usable) for a post text."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(F.length(text) == 0, F.lit("empty"))
            .when(~text.rlike(r"\S"), F.lit("blank")))


def words(text: Column) -> Column:
    """Lower-cased words: the text split on the single space character only.

    Empty pieces are dropped; tabs, line breaks and punctuation stay inside
    words.  ``lower`` is Java's locale-free full case mapping, so final sigma
    and dotted capital I are handled as Unicode specifies.
    """
    return F.filter(F.split(F.lower(text), " "), lambda w: w != F.lit(""))


def is_hashtag(word: Column) -> Column:
    """A hashtag is a word that starts with '#'; a lone '#' counts."""
    return word.startswith("#")


# Topic keywords of the bitcoin trend board, matched inside lower-cased hashtags.
TOPIC_KEYWORDS = ("btc", "bitcoin")


def is_topic_hashtag(word: Column, keywords=TOPIC_KEYWORDS) -> Column:
    cond = F.lit(False)
    for k in keywords:
        cond = cond | word.contains(k)
    return is_hashtag(word) & cond


def hashtags(text: Column) -> Column:
    """Array of the hashtags of a text, repeats kept, in order."""
    return F.filter(words(text), is_hashtag)


def sentences(text: Column) -> Column:
    """Array of the sentences of a text, in order, trailing white space removed."""
    return F.transform(F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0),
                       lambda s: F.regexp_replace(s, TRAILING_SPACE, ""))


def letter_tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, each lower-cased afterwards."""
    return F.transform(F.regexp_extract_all(text, F.lit(LETTER_RUN), 0), F.lower)


def longest_index(strings: Column) -> Column:
    """1-based index of the longest string (code points), the first on a tie."""
    lengths = F.transform(strings, F.length)
    return F.array_position(lengths, F.array_max(lengths)).cast("int")
