"""Fingerprints of documents whose distance follows the likeness of their texts.

Every word is hashed, and each bit of the hash votes for or against the same bit
of the fingerprint.  A word's weight is the square of its length, since the long
words are the rare ones that tell texts apart.  Fingerprints within a
Hamming radius are found through block tables, which permute the blocks of the
fingerprint so that any close pair agrees in the leading blocks of some table.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

BITS = 64
LONGEST = 16  # longer words weigh no more
BLANKS = r"[\x20\x09-\x0D]+"


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, a long, of every text; the keys must tell rows apart.

    The votes of two bits are summed in one number, 32 bits for each, which
    holds for texts of up to 16 million words.  Null counts as empty.  No text
    is shuffled if ``texts`` is partitioned by some of the keys.
    """
    words = texts.select(*keys, F.explode(F.split(F.coalesce(text, F.lit("")), BLANKS)).alias("word"))
    votes = words.selectExpr(*keys, "xxhash64(word) AS h",
                             f"CAST(pow(least(length(word) + 1, {LONGEST}), 2) AS long) AS w")
    half = BITS // 2  # bits j and j + 32 are counted in the halves of one sum
    sums = votes.groupBy(*keys).agg(F.expr("sum(w) AS total"), *[
        F.expr(f"sum((shiftrightunsigned(h, {j}) & {(1 << half) + 1}L) * w) AS s{j}") for j in range(half)])
    count = [f"(s{j} & {(1 << half) - 1}L)" for j in range(half)] + [
        f"shiftrightunsigned(s{j}, {half})" for j in range(half)]
    bits = [f"shiftleft(CAST(2 * {c} > total AS long), {b})" for b, c in enumerate(count)]
    return sums.selectExpr(*keys, " | ".join(bits) + " AS fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b) for all distinct values a < b of ``fingerprint`` that differ in 1 to ``radius`` bits.

    The bits are cut into ``radius + 2`` blocks.  A close pair agrees in two of
    them at least, so one table for each choice of two blocks, keyed by their
    bits, finds every pair.  Equal fingerprints are one value, so copies don't
    multiply; nulls are left out.
    """
    n = radius + 2
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]

    def signed(x: int) -> int:
        return x - (1 << 64) if x >= 1 << 63 else x

    distinct = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    tables = F.array(*[F.struct(F.lit(i).alias("table"),
                                F.col("fingerprint").bitwiseAND(F.lit(signed(masks[a] | masks[b]))).alias("key"))
                       for i, (a, b) in enumerate(combinations(range(n), 2))])
    rows = distinct.select("fingerprint", F.explode(tables).alias("at")).select("fingerprint", "at.*")
    other = rows.withColumnRenamed("fingerprint", "b")
    return (rows.withColumnRenamed("fingerprint", "a").join(other, ["table", "key"])
            .where(F.col("a") < F.col("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
            .select("a", "b").distinct())


def in_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """Deals rows out to ``ranges`` ranges of ``doc_id``, each with the row that follows it.

    Adds ``range`` and ``ahead``: 0 for the row in its own range, 1 for the
    copy of the next range's first row that ends a range, which after the last
    range is the very first row.  The bounds are ids of the table; there are
    ``ranges`` of them, and they alone reach the driver.
    """
    cuts = docs.agg(F.min("doc_id").alias("first"),
                    F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5],
                                        100 * ranges).alias("cuts")).first()
    bounds = sorted({c for c in cuts["cuts"] or [] if c > cuts["first"]}) if ranges > 1 else []
    n = len(bounds)
    own = F.lit(0)
    if n:
        known = F.array(*[F.lit(b).cast("long") for b in bounds])
        steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
        own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(  # binary search
            (at + step <= n) & (F.element_at(known, F.least(at + step, F.lit(n))) <= F.col("doc_id")),
            at + step).otherwise(at))
    at = docs.withColumn("_own", own)
    starts = F.col("doc_id") == (F.element_at(known, F.greatest("_own", F.lit(1))) if n else F.lit(None))

    def place(where: Column, ahead: int) -> Column:
        return F.struct(where.alias("range"), F.lit(ahead).alias("ahead"))

    places = F.array(place(F.col("_own"), 0),
                     F.when((F.col("_own") > 0) & starts, place(F.col("_own") - 1, 1)),
                     F.when(F.col("doc_id") == F.lit(cuts["first"]), place(F.lit(n), 1)))
    return (at.withColumn("_place", F.explode(F.array_compact(places)))
            .select(*docs.columns, "_place.range", "_place.ahead"))


def edited_fingerprints(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Compares every document with an edited copy of itself and with the next document.

    The edited text has its last quarter of characters (rounded down) replaced
    by the first as many of the document with the next higher ``doc_id``; the
    first document follows the last.  Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` in hex,
    ``near_edited`` and ``near_next`` (shares of equal bits), and ``n_close``,
    how many other fingerprints lie within ``radius`` bits.  Null texts count
    as empty.  Rows that repeat an id follow each other in the order of their
    texts; rows without ``doc_id`` have no place in the order and are left out.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_ranges(docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), ranges)
    order = Window.partitionBy("range").orderBy("ahead", "doc_id", "text")
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter),
                      F.substring(F.col("next"), F.lit(1), quarter))
    keys = ["range", "row", "ahead", "doc_id", "n_chars", "edited_sha256"]
    texts = (rows.withColumn("next", F.lead("text").over(order)).withColumn("row", F.row_number().over(order))
             .withColumn("edited", F.when(F.col("ahead") == 0, edited))
             .withColumn("n_chars", n.cast("long")).withColumn("edited_sha256", F.sha2("edited", 256))
             .select(*keys, F.posexplode(F.array("text", "edited")).alias("edit", "text"))
             .where("text IS NOT NULL"))
    prints = (text_fingerprints(texts, [*keys, "edit"]).groupBy(*keys)
              .agg(F.max(F.when(F.col("edit") == 0, F.col("fingerprint"))).alias("fingerprint"),
                   F.max(F.when(F.col("edit") == 1, F.col("fingerprint"))).alias("edited_fingerprint")))
    prints = stored(prints.withColumn("next", F.lead("fingerprint").over(
        Window.partitionBy("range").orderBy("row"))).where("ahead = 0").drop("range", "row", "ahead"), "fingerprints")
    close = close_fingerprints(prints, radius)
    n_close = stored(close.select(F.explode(F.array("a", "b")).alias("fingerprint"))
                     .groupBy("fingerprint").agg(F.count("*").alias("n_close")), "close")
    # Fewer than 1000 fingerprints stand for over a thousandth of the rows each:
    # those are broadcast, as a join would put all rows of one into one task.
    large = F.broadcast(prints.groupBy("fingerprint").agg(F.count("*").alias("copies"))
                        .where(F.col("copies") * 1000 > prints.count())
                        .join(n_close, "fingerprint", "left").drop("copies"))
    counted = prints.join(large, "fingerprint").unionByName(
        prints.join(large, "fingerprint", "left_anti").join(n_close, "fingerprint", "left"))

    def as_hex(c: str) -> Column:
        return F.lower(F.lpad(F.hex(c), 16, "0"))

    return counted.select(
        "doc_id", "n_chars", "edited_sha256", as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        F.coalesce("n_close", F.lit(0)).alias("n_close"))
