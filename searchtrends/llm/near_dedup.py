"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

Every document is the set of its word shingles.  A sketch fills its coordinates
in rounds: in each of the first t rounds every shingle falls into a random
coordinate, in the t rounds after that shingles are sent to each coordinate in
turn, and the earliest, then least, value stays.  So no coordinate ever remains
empty, and the share of equal coordinates concentrates around the similarity of
the sets as if t independent minima had been taken, in about the time of one.

Documents that share a band of coordinates become candidates, and every link is
confirmed on the full sets.  Within a bucket, members are compared with the
bucket's least document, so a large group of copies costs as many comparisons
as it has members.  Documents that share a bucket and still end up in different
components are then joined exactly on their rarest shingles, which long shared
passages don't trigger.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored

BAND_ROWS = 6
MISS = 1e-6  # most chance of missing a pair that is just similar enough
BLOCK_WORDS = 400_000
LARGE_CLASS = 1000


def bands_for(similarity: float) -> int:
    """Bands needed for pairs of that similarity to share one with chance 1 - MISS."""
    if similarity >= 1:
        return 1
    return max(1, math.ceil(math.log(MISS) / math.log(1 - similarity ** BAND_ROWS)))


def scrambled(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


class Shingler:
    """Hashed sets of runs of ``size`` words of a text."""

    def __init__(self, size: int):
        self.size, self.hashes = size, _WordHashes()
        self.place = scrambled(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def words(self, text: str | None) -> np.ndarray:
        """Hashes of the words between blanks; A-Z count as lower case."""
        found = (text or "").encode("utf-8", "replace").lower().split()
        return np.fromiter(map(self.hashes.__getitem__, found), np.uint64, len(found))

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes; a text of fewer words is one shingle, none without words."""
        w = self.words(text)
        if not len(w):
            return w
        n = max(1, len(w) - self.size + 1)
        total = np.full(n, min(len(w), self.size), np.uint64)
        for k in range(min(self.size, len(w))):
            total = total * np.uint64(31) + w[k:k + n] * self.place[k]
        return np.unique(scrambled(total))


def sketches(sets: list[np.ndarray], t: int) -> np.ndarray:
    """One row of ``t`` coordinates for each set; sets must not be empty."""
    full = np.uint64(2**64 - 1)
    out = np.full(len(sets) * t, full, np.uint64)
    values = np.concatenate(sets)
    at = np.repeat(np.arange(len(sets)) * t, [len(s) for s in sets])
    for turn in range(2 * t):
        h = scrambled(values + scrambled(np.array([turn + 1], np.uint64)))
        coordinate = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(t) >> np.uint64(32)).astype(np.int64)
        if turn >= t:
            coordinate[:] = turn - t
        np.minimum.at(out, at + coordinate, np.uint64(turn << 32) | (h >> np.uint64(32)))
        open_ = (out.reshape(-1, t) == full).any(1)
        if not open_.any():
            break
        keep = open_[at // t]
        values, at = values[keep], at[keep]
    return out.reshape(-1, t)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band of ``BAND_ROWS`` coordinates, different for each band's number."""
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(sketch), bands)).copy()
    for k in range(BAND_ROWS):
        key = scrambled(key * np.uint64(0x9E3779B97F4A7C15) + sketch[:, k::BAND_ROWS])
    return key


def list_array(rows: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), flat.view(np.int64))


def _described(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, band keys) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)

        def batch(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
            some = [s for s in sets if len(s)]
            keys = iter(band_keys(sketches(some, bands * BAND_ROWS), bands) if some else ())
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None
                                    for s in sets], pa.binary()),
                "bands": list_array([next(keys) if len(s) else s for s in sets])})

        for b in batches:
            ids, sets, n = [], [], 0
            for i, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids.append(i)
                sets.append(shingler.shingles(text.as_py()))
                n += len(sets[-1])
                if n >= BLOCK_WORDS:
                    yield batch(ids, sets)
                    ids, sets, n = [], [], 0
            if ids:
                yield batch(ids, sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)
        for b in batches:
            for part in range(0, b.num_rows, 500):
                c = b.slice(part, 500)
                yield pa.RecordBatch.from_pydict({
                    "id": c.column("doc_id"),
                    "shingles": list_array([shingler.shingles(t.as_py()) for t in c.column("text")])})

    return docs.mapInArrow(run, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u")
            .join(sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v"))
    common = F.size(F.array_intersect("a", "b"))
    return both.where(100 * common >= percent * (F.size("a") + F.size("b") - common)).select("u", "v")


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of different ``part`` that may be similar enough; none that is gets lost.

    With shingles ordered by how many of these sets hold them, rarest first,
    the first common shingle of two similar sets stands among the first few of
    both: the larger set y shares at least ``percent`` of its shingles, and the
    smaller x at least 2p / (100 + p) of its own.  Where it stands also bounds
    how many shingles can follow in common, which rules out most pairs that
    only share a long passage.
    """
    n = F.size("shingles").cast("long")
    held = sets.select("id", "part", n.alias("n"), F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(F.count("*").alias("spread"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("spread", "shingle"))
    first = stored(held.join(spread, "shingle").withColumn("place", place)
                   .where((F.col("spread") > 1)
                          & (F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)),
                   "rare")
    larger = first.select("shingle", F.col("id").alias("v"), F.col("n").alias("nv"), F.col("part").alias("pv"),
                          F.col("place").alias("iv"))
    smaller = first.where(F.col("place") <= F.col("n") + 1
                          - F.ceil(F.col("n") * 2 * percent / (100 + percent))).select(
        "shingle", F.col("id").alias("u"), F.col("n").alias("nu"), F.col("part").alias("pu"),
        F.col("place").alias("iu"))
    return (smaller.join(larger, "shingle")
            .where(f"(1 + least(nu - iu, nv - iv)) * {100 + percent} >= {percent} * (nu + nv)")
            .where("pu <> pv AND (nu < nv OR nu = nv AND u < v)").where(100 * F.col("nu") >= percent * F.col("nv"))
            .select("u", "v").distinct())


def with_class(described: DataFrame, classes: DataFrame) -> DataFrame:
    """Adds the ``component_id`` of every document's class.

    A class with more than one in ``LARGE_CLASS`` of all copies would fill one
    task of a join; there are fewer than ``LARGE_CLASS`` of those, so they are
    broadcast, and only the other documents are shuffled.
    """
    total = classes.agg(F.sum("copies")).first()[0] or 0
    large = F.broadcast(classes.where(F.col("copies") * LARGE_CLASS > total).drop("copies"))
    return (described.join(large, "digest").unionByName(
        described.join(large, "digest", "left_anti").join(classes.drop("copies"), "digest", "left")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Two documents are linked if 100 * |A and B| >= ``percent`` * |A or B| for
    their sets of ``shingle_words``-word shingles; ``component_id`` is the
    least ``doc_id`` that can be reached over links, and that document is
    ``kept``.  A text with fewer words is one shingle; null, empty and blank
    texts have none and are linked with nothing.  ``doc_id`` must be a whole
    number; rows that repeat one are one document and get the same answer, and
    a row without one is kept and belongs to no component.
    """
    described = stored(_described(docs, shingle_words, bands_for(percent / 100)), "described")
    # Equal sets are one class, named by its least document; only that one goes on.
    classes = (described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    firsts = described.select("doc_id", "digest", F.col("n_shingles").alias("n"), "bands").join(
        classes.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"])
    members = firsts.select(F.col("doc_id").alias("id"), "n", F.explode("bands").alias("bucket"))
    leaders = (members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("first"), F.max("id").alias("last"))
               .where("first.id < last").select("bucket", "first"))
    members = stored(members.join(leaders, "bucket"), "buckets")

    def alike_in_size(a: str, b: str):
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    pairs = (members.where(F.col("first.id") < F.col("id")).where(alike_in_size("first.n", "n"))
             .select(F.col("first.id").alias("u"), F.col("id").alias("v")).distinct())
    candidates = members.select(F.col("id").alias("doc_id")).distinct()
    sets = shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(
        candidates.hint("shuffle_hash"), "doc_id", "left_semi"), shingle_words)
    sets = stored(sets.dropDuplicates(["id"]), "shingles")
    links = stored(confirmed(pairs, sets, percent), "links")
    found = connected_components(links)

    placed = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("part")))
    split = (placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("bucket"))
    apart = placed.join(split, "bucket").select("id", "part").distinct()
    more = stored(confirmed(_sharing_rare(sets.join(apart, "id"), percent), sets, percent), "links")
    classes = (classes.join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("id", "digest", "copies", F.coalesce("component", "id").alias("component_id")))
    if not more.isEmpty():
        part = classes.select("id", "component_id")
        joined = connected_components(
            more.join(part.select(F.col("id").alias("u"), F.col("component_id").alias("a")), "u")
            .join(part.select(F.col("id").alias("v"), F.col("component_id").alias("b")), "v")
            .select(F.col("a").alias("u"), F.col("b").alias("v")))
        classes = (classes.join(joined.withColumnRenamed("node", "component_id"), "component_id", "left")
                   .withColumn("component_id", F.coalesce("component", "component_id")))
    return (with_class(described.select("doc_id", "n_shingles", "digest"),
                        stored(classes.select("digest", "copies", "component_id"), "classes"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(),
                                               F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))
