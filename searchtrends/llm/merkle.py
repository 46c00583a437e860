"""Merkle manifest of a table: one root digest vouches for every row.

A row's digest is a leaf.  The leaves of a group, in the order of their keys,
are hashed in runs of two until one digest remains, and so are the groups.
Anyone who knows the root can check a single row with the digests that stand
beside its way up, without reading the rest of the table.

Those proofs come from pointer jumping.  Every node first holds the segment to
its parent; each self-join then appends the segment of the ancestor reached so
far, which doubles the distance, until the leaves hold their way to the root.
After a join over a distance of d only nodes on every 2d-th level can still be
needed, so the joined side shrinks quickly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

FEW_NODES = 4096  # most nodes to send to every task; each holds the digests of at most 64 levels


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values' texts: '-' for null, else byte count, ':' and the text."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256))


def hex_text(digest: Column) -> Column:
    """A digest as lowercase hex text, '' for null."""
    return F.coalesce(F.lower(F.hex(digest)), F.lit(""))


def joint_digest(*digests: Column) -> Column:
    """SHA-256 of the digests' hex texts, one behind the other; null ones add nothing."""
    return F.unhex(F.sha2(F.concat(*[hex_text(d) for d in digests]), 256))


def fold(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda own, s: joint_digest(s["left"], own, s["right"]))


def proof_text(path: Column) -> Column:
    """The hex texts of the digests of a path, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda s: F.concat(hex_text(s["left"]), hex_text(s["right"]))), "")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Runs (tree, at, size, first, second) of two nodes, one table for each level from the leaves up.

    ``size`` is the number of nodes that the run's tree has on the next level.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = []
    for _ in range((largest - 1).bit_length()):
        def child(side: int) -> Column:
            return F.max(F.when(F.col("at") % 2 == side, F.struct("digest", "row")))

        runs = stored(nodes.where("size > 1")
                      .groupBy("tree", F.expr("at div 2").alias("at"), F.expr("(size + 1) div 2").alias("size"))
                      .agg(child(0).alias("first"), child(1).alias("second")), "runs")
        levels.append(runs)
        nodes = runs.select("tree", "at", "size", joint_digest(F.col("first.digest"), F.col("second.digest"))
                            .alias("digest"), F.lit(None).cast(nodes.schema["row"].dataType).alias("row"))
    return levels


def _first_segments(runs: DataFrame, level: int) -> DataFrame:
    """Every node of a level with the step to its parent."""
    def step(left: Column, right: Column) -> Column:
        return F.array(F.struct(left.alias("left"), right.alias("right")))

    none = F.lit(None).cast("binary")
    first = F.struct((F.col("at") * 2).alias("at"), F.col("first.row").alias("row"),
                     step(none, F.col("second.digest")).alias("path"))
    second = F.struct((F.col("at") * 2 + 1).alias("at"), F.col("second.row").alias("row"),
                      step(F.col("first.digest"), none).alias("path"))
    both = F.when(F.col("second").isNull(), F.array(first)).otherwise(F.array(first, second))
    return runs.select("tree", F.explode(both).alias("node")).select(
        F.lit(level).alias("level"), "tree", "node.*")


def climb(nodes: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Paths (tree, row, path) of all leaves and roots (tree, root) of all trees.

    ``nodes`` holds the ``count`` leaves: ``tree``, the place ``at`` in it from
    0, the tree's ``size``, a ``digest`` and any ``row`` to carry along.
    """
    levels = _levels(nodes)
    alone = nodes.where("size = 1")
    roots = reduce(DataFrame.unionByName, [runs.where("size = 1").select(
        "tree", joint_digest(F.col("first.digest"), F.col("second.digest")).alias("root"))
        for runs in levels], alone.select("tree", F.col("digest").alias("root")))
    none = F.array().cast("array<struct<left: binary, right: binary>>")
    paths = alone.select("tree", "row", none.alias("path"))
    if not levels:
        return paths, roots
    ways = reduce(DataFrame.unionByName, [_first_segments(runs, i) for i, runs in enumerate(levels)])
    distance = 1
    while distance < len(levels):
        above = ways.where(F.col("level") % (2 * distance) == distance).select(
            (F.col("level") - distance).alias("level"), "tree", F.col("at").alias("_above"),
            F.col("path").alias("_rest"))
        # Trees of two nodes or more have at most twice their share of nodes on a level.
        if count * 4 >> distance <= FEW_NODES:
            above = F.broadcast(above)
        ways = (ways.where(F.col("level") % (2 * distance) == 0)
                .withColumn("_above", F.shiftright("at", distance))
                .join(above, ["level", "tree", "_above"], "left")
                .select("level", "tree", "at", "row",
                        F.concat("path", F.coalesce("_rest", none)).alias("path")))
        distance *= 2
        if distance < len(levels):
            ways = stored(ways, "ways")
    return paths.unionByName(ways.where("level = 0").select("tree", "row", "path")), roots


def _placed(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's ``tree`` (number of its group), place ``at`` within it and the tree's ``size``.

    Leaves are sorted in ranges.  How many leaves of a group lie in earlier
    ranges follows from one row for each range and group, so no task sees a whole group.
    """
    order = ["group", "key", "leaf", "found"]
    leaves = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("nth", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("nth", 33)  # the upper bits number the range, the lower ones its rows
    of_group = Window.partitionBy("group")
    ranges = (leaves.groupBy("group", part.alias("part")).agg(F.min("nth").alias("start"), F.count("*").alias("n"))
              .withColumn("tree", F.dense_rank().over(Window.orderBy("group")) - 1)
              .withColumn("size", F.sum("n").over(of_group))
              .withColumn("before", F.sum("n").over(of_group.orderBy("part")) - F.col("n"))
              .select(F.col("group").alias("_group"), F.col("part").alias("_part"), "start", "tree", "size", "before"))
    return (leaves.join(F.broadcast(ranges), F.col("group").eqNullSafe(F.col("_group")) & (part == F.col("_part")))
            .withColumn("at", F.col("before") + F.col("nth") - F.col("start")))


def build_manifest(rows: DataFrame, key: str, group: str, fields: Sequence[str],
                   found: Column | None = None) -> DataFrame:
    """(key, leaf, subroot, root, path, folded_root, verified) of every row.

    ``leaf`` is the ``row_digest`` of ``fields``.  In each ``group`` leaves
    stand in the order of ``key``, null first; rows that repeat a key follow
    their digests.  ``subroot`` is the group's digest and ``root`` the table's,
    with the groups in order, null first.  ``path`` lists, from the leaf up,
    what stands to the ``left`` and ``right`` in each run.

    ``found`` is the digest of the row as it is now, where that may differ from
    ``fields`` (null: unchanged).  ``folded_root`` follows from it and the path;
    ``verified`` tells whether that is the root.  An empty table gives no rows.
    Other columns of ``rows`` play no part, whatever their names.  There must be
    few enough groups to number them in one task.
    """
    leaf = row_digest([F.col(c) for c in fields])
    leaves = stored(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("leaf"),
                                (F.lit(None).cast("binary") if found is None else found).alias("found")), "digests")
    placed = stored(_placed(leaves).select("tree", "at", "size", F.col("leaf").alias("digest"),
                                           F.struct("key", "leaf", "found").alias("row")), "placed")
    paths, subroots = climb(placed, placed.count())
    subroots = stored(subroots, "subroots")
    groups = subroots.count()
    tops = subroots.select(F.lit(0).alias("tree"), F.col("tree").cast("long").alias("at"),
                           F.lit(groups).cast("long").alias("size"), F.col("root").alias("digest"),
                           F.struct(F.col("tree").alias("group"), F.col("root").alias("subroot")).alias("row"))
    upper, root = climb(tops, groups)
    ends = upper.join(F.broadcast(root), "tree").select(
        F.col("row.group").alias("tree"), F.col("row.subroot").alias("subroot"), F.col("path").alias("_rest"), "root")
    whole = F.concat("path", "_rest")
    return (paths.join(F.broadcast(ends), "tree")
            .select(F.col("row.key").alias(key), F.col("row.leaf").alias("leaf"), "subroot", "root",
                    whole.alias("path"), fold(whole, F.coalesce("row.found", "row.leaf")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
