"""Similarity join of word-shingle sets over group counts.

The shingles of a set are hashed into groups.  That serves twice:

* Two similar sets differ in few shingles, so some group is the same in both.
  Sets meet in buckets, one for each group they hold.
* The numbers of shingles in the groups are a point, and the sum of the
  smaller counts of two points bounds how much their sets overlap.  The points
  of a bucket are indexed in a tree of nodes with the largest count in each
  group, so most pairs are ruled out a node at a time.  What survives is
  confirmed on the full sets.

Buckets first link every member with their first one, which settles groups of
copies in as many comparisons as they have members.  Only members that are
still apart afterwards go through the tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .near_dedup import BLOCK_WORDS, Shingler, confirmed, list_array, scrambled, shingle_sets, with_class
from .stored import stored

GROUPS = 48  # groups by which a set is found among those of similar size
MISS = 1e-6  # most chance that two sets just similar enough share none of them
BAND = 1.5  # sizes from one bound to the next use the same groups
NODE_SHINGLES = 10_000  # of all points of a node together
COARSE = 16  # groups in the nodes' bounds


def _bound(band: int) -> int:
    return math.ceil(BAND**band)


def bands_of(size: int, percent: int) -> list[int]:
    """Bands in which a set of this size can be one of two similar sets, by the size of the larger."""
    band = 0
    while _bound(band + 1) <= size:
        band += 1
    bands = [band]
    while percent * _bound(bands[-1] + 1) <= 100 * size:
        bands.append(bands[-1] + 1)
    return bands


def groups_of(band: int, percent: int) -> int:
    """Groups to hash into, so that each stays the same with the chance that ``MISS`` asks for.

    0 if sets of these sizes are similar only if they are equal.
    """
    differing = 2 * (_bound(band + 1) - 1) * (100 - percent) // (100 + percent)
    same = 1 - MISS ** (1 / GROUPS)
    return math.ceil(1 / (1 - same ** (1 / differing))) if differing else 0


def bucket_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each group that isn't empty; small sets are hashed into groups several times."""
    keys = []
    for band in bands_of(len(shingles), percent):
        groups = groups_of(band, percent)
        if not groups:
            continue
        turns = np.arange(-(-GROUPS // groups), dtype=np.uint64)
        h = scrambled(shingles + scrambled(turns + np.uint64(1))[:, None])
        slot = ((h >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)) + turns[:, None] * np.uint64(groups)
        seen = slot < GROUPS
        content = np.zeros(GROUPS, np.uint64)
        np.add.at(content, slot[seen].astype(np.int64), scrambled(h[seen]))
        held = np.flatnonzero(content)
        keys.append(scrambled(content[held] + scrambled((held + 1 + GROUPS * band).astype(np.uint64))))
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def _described(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the set, bucket keys) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(size)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            ids, sizes, digests, keys = zip(*rows)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()), "buckets": list_array(keys)})

        for b in batches:
            rows, words = [], 0
            for i, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                s = shingler.shingles(text.as_py())
                rows.append((i, len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None,
                             bucket_keys(s, percent) if len(s) else s))
                words += len(s)
                if words >= BLOCK_WORDS:
                    yield batch(rows)
                    rows, words = [], 0
            if rows:
                yield batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each group.

    There are one or two groups, a power of two together, for each shingle.  So
    few shingles share one by chance that the smaller counts add up to little
    more than the overlap, and every count fits a byte.
    """
    groups = max(COARSE, 1 << max(0, len(shingles) - 1).bit_length())
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.uint8)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts in fewer groups."""
    return counts.reshape(-1, groups).sum(0, dtype=np.uint16)


def _points(sets: DataFrame) -> DataFrame:
    """(id, n, counts, coarse) of every set; ``counts`` has a byte for each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts = [group_counts(s.values.to_numpy().view(np.uint64)) for s in b.column("shingles")]
            yield pa.RecordBatch.from_pydict({
                "id": b.column("id"), "n": pa.array([int(c.sum()) for c in counts], pa.int64()),
                "counts": pa.array([c.tobytes() for c in counts], pa.binary()),
                "coarse": pa.array([folded(c, COARSE).tolist() for c in counts], pa.list_(pa.int64()))})

    return sets.select("id", "shingles").mapInArrow(run, "id long, n long, counts binary, coarse array<long>")


def _overlapping(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of points of two nodes that may be similar enough and lie in different parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: list[tuple[int, int]] = []
            for one, other in zip(b.column("one").to_pylist(), b.column("other").to_pylist()):
                points = [[np.frombuffer(p["counts"], np.uint8) for p in node] for node in (one, other)]
                groups = min(len(c) for node in points for c in node)
                a, c = (np.array([folded(p, groups) for p in node]) for node in points)
                rough_a, rough_c = (m.reshape(len(m), 4, -1).sum(1) for m in (a, c))  # a quarter of the groups
                n, ids, parts = (np.array([p[k] for p in other]) for k in ("n", "id", "part"))
                for p, own, rough in zip(one, a, rough_a):
                    least = percent * (p["n"] + n) / (100 + percent)
                    near = np.flatnonzero((np.minimum(rough, rough_c).sum(1) >= least) & (parts != p["part"]))
                    near = near[np.minimum(own, c[near]).sum(1) >= least[near]]
                    found += [(min(p["id"], i), max(p["id"], i)) for i in ids[near].tolist()]
            u, v = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return pairs.select("one", "other").mapInArrow(run, "u long, v long").distinct()


def tree_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of sets that share a bucket, lie in different parts and may be similar enough.

    ``members`` holds (bucket, id, part).  Nodes hold points of similar
    size, about ``NODE_SHINGLES`` shingles together.  Two nodes of a bucket are compared unless their
    sizes or the sum of their smaller largest counts rule out every pair.
    """
    step = F.floor(F.log("n") / math.log(1.1)).cast("int")
    points = stored(_points(sets.join(members.select("id").distinct(), "id", "left_semi"))
                    .withColumn("step", step), "points")
    placed = members.join(points.select("id", "step", "n"), "id")
    cells = placed.groupBy("bucket", "step").agg(F.ceil(F.sum("n") / NODE_SHINGLES).alias("cells"))
    nodes = stored(placed.join(cells, ["bucket", "step"])
                   .withColumn("cell", F.pmod(F.xxhash64("id"), "cells")).drop("n")
                   .join(points.drop("step"), "id")
                   .groupBy("bucket", "step", "cell").agg(
                       F.collect_list(F.struct("id", "part", "n", "counts")).alias("points"),
                       F.min("n").alias("least"), F.max("n").alias("most"),
                       F.min("part").alias("low"), F.max("part").alias("high"),
                       F.array(*[F.max(F.col("coarse")[i]) for i in range(COARSE)]).alias("top")), "nodes")
    a, b = nodes.alias("a"), nodes.alias("b")
    shared = F.aggregate(F.zip_with("a.top", "b.top", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda x, y: x + y)
    near = (a.join(b, F.col("a.bucket") == F.col("b.bucket"))
            .where("a.step < b.step OR a.step = b.step AND a.cell <= b.cell")
            .where(f"100 * a.most >= {percent} * b.least")
            .where("least(a.low, b.low) < greatest(a.high, b.high)")
            .where((100 + percent) * shared >= percent * (F.col("a.least") + F.col("b.least"))))
    return _overlapping(near.select(F.col("a.points").alias("one"), F.col("b.points").alias("other")), percent)


def joined_sets(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link if 100 * |A and B| >= ``percent`` * |A or B| for their
    sets of ``shingle_words``-word shingles, and ``component_id`` is the least
    ``doc_id`` that can be reached over links.  A text with fewer words is one
    shingle; null, empty and blank texts have none and link with nothing.
    Rows that repeat a ``doc_id`` get the same component; rows without one have
    none.  Other columns play no part.
    """
    described = stored(_described(docs, shingle_words, percent), "described")
    # Equal sets are one class, named by its least document; only that one goes on.
    classes = (described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    members = described.join(classes.select(F.col("id").alias("doc_id"), "digest"), ["doc_id", "digest"]).select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket"))
    firsts = (members.groupBy("bucket").agg(F.min(F.struct("id", "n")).alias("first"), F.max("id").alias("last"))
              .where("first.id < last").select("bucket", "first"))
    members = stored(members.join(firsts, "bucket"), "buckets")
    pairs = (members.where(F.col("first.id") < F.col("id"))
             .where(100 * F.least("first.n", "n") >= percent * F.greatest("first.n", "n"))
             .select(F.col("first.id").alias("u"), F.col("id").alias("v")).distinct())
    met = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(
        met.hint("shuffle_hash"), "doc_id", "left_semi"), shingle_words).dropDuplicates(["id"]), "shingles")
    found = connected_components(stored(confirmed(pairs, sets, percent), "links"))

    placed = (members.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("part")))
    split = (placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("bucket"))
    apart = stored(placed.join(split, "bucket"), "apart")
    more = confirmed(tree_pairs(apart, sets, percent), sets, percent)
    # Links between parts join what the first pass found.
    part = found.select(F.col("node").alias("id"), F.col("component").alias("part"))
    links = stored(more.join(part.withColumnRenamed("id", "u").withColumnRenamed("part", "a"), "u", "left")
                   .join(part.withColumnRenamed("id", "v").withColumnRenamed("part", "b"), "v", "left")
                   .select(F.coalesce("a", "u").alias("u"), F.coalesce("b", "v").alias("v")), "links")
    merged = connected_components(links)
    classes = (classes.join(found.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("part", F.coalesce("component", "id")).drop("component")
               .join(merged.withColumnRenamed("node", "part"), "part", "left")
               .select("digest", "copies", F.coalesce("component", "part").alias("component_id")))
    return (with_class(described.select("doc_id", "n_shingles", "digest"), stored(classes, "classes"))
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
