"""Mixing sources of documents to target weights.

Every document gets a hash-random key.  Within a source, documents stand in the
order of their keys; ranges of keys and a prefix sum over the ranges give each
document the number of words that come before it, without any task seeing a
whole source.  A source is then read until its budget is spent: whole passes
first, and the last pass is cut at the exact word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096  # ranges of the random key within each source

BLANKS = "\t\n\u000b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII blanks; 0 for null."""
    spaced = F.concat(F.lit(" "), F.translate(text, BLANKS, " " * len(BLANKS)))
    return F.coalesce(F.regexp_count(spaced, F.lit(" [^ ]")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from one (source, source_size) row for each source.

    Sources in code point order, null last, take the ``weights`` in turn and
    share the sum of all sizes by weight.  No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight.  With the sources
    sorted by the share at which they are full, the full ones come first and
    two running sums find where they end.  The windows see one row a source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (turn + 1).cast("int"))
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0.0)
    return (sizes.withColumn("weight", w)
            .withColumn("full_at", most * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(all_rows)
                        - most * F.coalesce(F.sum("source_size").over(before), zero))
            .withColumn("rate", F.col("left") / (F.sum("weight").over(all_rows)
                                                 - F.coalesce(F.sum("weight").over(before), zero)))
            # The rate at the first source that isn't full holds for all after it.
            .withColumn("rate", F.min(F.when(F.col("full_at") >= F.col("rate"),
                                             F.struct("full_at", "source", "rate"))).over(all_rows)["rate"])
            .select("source", "source_size",
                    F.least(most * F.col("source_size"),
                            F.coalesce("rate", zero) * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float], most: float = 3, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` is the number of words of the text and ``taken`` how many of them
    the mix uses: whole passes over the source count every document again, and
    the pass in which the budget ends cuts one document short.  The words taken
    of a source are its target rounded to a whole number.  Null is a source of
    its own; texts without words take part with 0.  The order depends on
    ``seed``, the id and the text alone, so reruns agree.  Columns of ``docs``
    that have one of the four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken").withColumn("size", word_count(F.col("text")))
    # Rows that are equal in all of these may change places without changing a result.
    docs = (docs.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
            .withColumn("_range", F.shiftrightunsigned("_key", 52).cast("int")))
    ranges = docs.groupBy("source", "_range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    ahead = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranges.withColumn("_ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_s"), F.col("_range").alias("_r"),
                       "_ahead", "source_size", "target"))
    inside = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = budget - passes * F.col("source_size")
    before = F.col("_ahead") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    return (docs.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
            .withColumn("taken", (passes * F.col("size")
                                  + F.greatest(F.lit(0), F.least("size", last - before))).cast("long"))
            .drop("_key", "_range", "_ahead", "_s", "_r"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The documents of the mix themselves: one row for each pass that uses a document.

    Takes what ``mix_sources`` returns.  The document at which a budget ends is
    cut behind its last word taken, and ``n_chars``, if there, follows the text.
    Documents of which nothing is taken, texts without words among them, are gone.
    """
    words = F.least(F.col("size"), F.col("taken") - F.col("_pass") * F.col("size"))
    # Every part is a word with the blanks before it.
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(parts, F.lit(1), words.cast("int")), "")
    rows = (mixed.where("taken > 0")
            .withColumn("_pass", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("taken") / F.col("size")) - 1)
                                                      .cast("int"))))
            .withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text"))))
    if "n_chars" in rows.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType))
    return rows.drop("_pass", "size", "source_size", "target", "taken")
