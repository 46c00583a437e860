"""Judging URLs by rules, and by boosted trees where no rule fits.

Rules name a host with all its subdomains and the beginning of a path.  URLs
that a rule decides are labelled examples; gradient-boosted trees learn from
their lexical features to judge the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased.

    Empty for null and for texts without ``://``.
    """
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null.

    ``rules`` holds (host and path such as ``example.com/de/``, verdict).  Of
    rules that are equally long the first one given wins.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(reversed(rules), key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _count(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits a character, from how often each character of the text occurs."""
    chars = F.split(text, "")
    n = F.greatest(F.size(chars), F.lit(1)).cast("double")

    def part(c: Column) -> Column:
        share = F.size(F.filter(chars, lambda x: x == c)) / n
        return -share * F.log2(share)

    return F.aggregate(F.transform(F.array_distinct(chars), part), F.lit(0.0), lambda a, x: a + x)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Named numeric features of a URL's text; all are defined for null and empty URLs."""
    u = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(u), F.lit(1)).cast("double")
    return {
        "length": F.length(u).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": _count(host, r"[^.]+"),
        "depth": _count(path, r"/[^/]+"),
        "digit_ratio": _count(u, r"[0-9]") / size,
        "mark_ratio": _count(u, r"[^A-Za-z0-9]") / size,
        "entropy": _entropy(u),
        "parameters": _count(F.regexp_extract(u, r"\?([^#]*)", 1), r"[^&]+"),
        "fragment": _count(u, "#"),
        "secure": F.lower(F.substring(u, 1, 8)).eqNullSafe("https://").cast("double"),
    }


PLACES = ("suffix", "folder")
PARTS = 5


def _blocked(blocked: Column, n: Column) -> Column:
    """Share of blocked URLs, drawn towards one half where there are few."""
    return (blocked + 1.0) / (n + 2.0)


def _with_rates_of_others(known: DataFrame) -> DataFrame:
    """Adds how often URLs with the same suffix, and the same folder, are blocked in the other parts of the sample.

    A URL's own label, and those of the part it is in, say nothing here, so
    trees can't learn labels back from these rates.
    """
    out = known.withColumn("part", F.pmod(F.xxhash64("url", "page_id"), F.lit(PARTS)))
    for name in PLACES:
        every, same = Window.partitionBy(name), Window.partitionBy(name, "part")
        out = out.withColumn(f"{name}_blocked", _blocked(
            F.sum("label").over(every) - F.sum("label").over(same), F.count("*").over(every) - F.count("*").over(same)))
    return out


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], sample: int = 20_000,
               trees: int = 15, depth: int = 4) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``p_block`` of every page.

    Where no rule fits, ``verdict`` is ``block`` if the trees give it a
    probability (``p_block``) of 0.5 or more.  They learn from at most
    ``sample`` URLs that rules decide, half of them for each verdict so that a
    rare one is learned too, drawn by hashed id; two of their
    features are how often rules block other URLs with the same host suffix and
    the same first folder in that sample.  If the rules decide all of them alike,
    or none, the others are allowed.  Null and malformed URLs are judged too.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = (pages.select("page_id", "url", host.alias("host"), path.alias("path"))
             .withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("suffix", F.substring_index("host", ".", -1))
             .withColumn("folder", F.regexp_extract("path", r"^/([^/]*)/", 1)))
    ruled = parts.where("r IS NOT NULL").withColumn("label", (F.col("r.verdict") == "block").cast("double"))

    def drawn(label: int) -> DataFrame:
        return (ruled.where(F.col("label") == label)
                .orderBy(F.xxhash64("page_id", "url"), "page_id", "url").limit(sample // 2))

    known = drawn(0).unionByName(drawn(1)).persist()
    try:
        if known.select("label").distinct().count() < 2:
            return parts.select("page_id", "host", "path", "r.rule",
                                F.coalesce("r.verdict", F.lit("allow")).alias("verdict"),
                                F.lit(None).cast("double").alias("p_block"))

        def assembled(df: DataFrame) -> DataFrame:
            columns = lexical_features(F.col("url"), F.col("host"), F.col("path"))
            rates = [f"{name}_blocked" for name in PLACES]
            return VectorAssembler(inputCols=[*columns, *rates], outputCol="features").transform(
                df.withColumns(columns).fillna(0.5, rates))

        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(
            assembled(_with_rates_of_others(known)).select("features", "label").coalesce(2))
        # As many values as sampled URLs at most, so these small tables travel to the scan.
        for name in PLACES:
            rates = known.groupBy(name).agg(_blocked(F.sum("label"), F.count("*")).alias(f"{name}_blocked"))
            table = parts.sparkSession.createDataFrame(rates.collect(), rates.schema)
            parts = parts.join(F.broadcast(table), name, "left")
    finally:
        known.unpersist()
    scored = model.transform(assembled(parts)).withColumn(
        "p_block", F.element_at(vector_to_array("probability"), 2))
    other = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "r.rule",
                         F.coalesce("r.verdict", other).alias("verdict"), "p_block")
