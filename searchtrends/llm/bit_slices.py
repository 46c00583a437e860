"""Exact top-k inner products over a bit-sliced index.

Vectors of whole numbers are stored by bit: slice b of attribute d is a bitmap
with one bit for each row.  A query multiplies and adds attribute slices with
bitmap arithmetic alone, which yields the scores of all rows as slices again.
The best rows are then picked from the most significant slice downward, and the
rows that tie at the boundary are settled exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768  # rows of an index block
QUERY_ROWS = 512  # queries that meet a block in one task
LARGEST = 2.0**62  # of a component's absolute value


def quantised(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component, or null for vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fits = F.forall(vector, lambda v: F.abs(v.cast("double") * scale) < LARGEST)
    x = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    return F.when(finite, F.when(fits, x).otherwise(F.raise_error(F.lit("a component times the scale exceeds 2^62"))))


class SlicedIndex:
    """Bitmaps of a block of vectors, one for each bit of each attribute."""

    def __init__(self, rows: np.ndarray):
        self.n = len(rows)
        self.low = int(rows.min(initial=0))
        shifted = (rows - self.low).astype(np.uint64)  # slices hold no signs
        self.bits = max(1, int(shifted.max(initial=0)).bit_length())
        words = -(-self.n // 64)
        self.slices = np.zeros((self.bits, rows.shape[1], words), np.uint64)
        for b in range(self.bits):
            packed = np.packbits((shifted.T >> np.uint64(b)).astype(np.uint8) & 1, axis=1, bitorder="little")
            self.slices[b].view(np.uint8)[:, :packed.shape[1]] = packed
        self.valid = np.zeros(words, np.uint64)
        every = np.packbits(np.ones(self.n, np.uint8), bitorder="little")
        self.valid.view(np.uint8)[:len(every)] = every

    def score_slices(self, query: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of all scores, least significant first, and the number to add to each score."""
        size, width = np.abs(query), self.bits
        base = int(query.sum()) * self.low - int(size[query < 0].sum()) * (2**width - 1)
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for k in range(int(size.max(initial=0)).bit_length()):
            plus, minus = ((size >> k & 1).astype(bool) & s for s in (query > 0, query < 0))
            for b in range(width):  # -q * x = q * (all ones - x) - q * (all ones)
                columns[k + b] += [self.slices[b][plus], ~self.slices[b][minus]]
        out, place = [], 0
        while place in columns or any(c > place for c in columns):
            maps = np.concatenate(columns.pop(place)) if place in columns else self.slices[0][:0]
            while len(maps) > 1:  # three bitmaps of one place make a sum here and a carry above
                if len(maps) == 2:
                    a, b = maps
                    columns[place + 1].append((a & b)[None])
                    maps = (a ^ b)[None]
                    break
                m = len(maps) // 3
                a, b, c = maps[:m], maps[m:2 * m], maps[2 * m:3 * m]
                ab = a ^ b
                columns[place + 1].append((a & b) | (ab & c))
                maps = np.concatenate([ab ^ c, maps[3 * m:]])
            out.append(maps[0] & self.valid if len(maps) else np.zeros_like(self.valid))
            place += 1
        return np.array(out) if out else np.zeros((1, len(self.valid)), np.uint64), base

    def best(self, query: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` highest scores, in row order; the first rows win ties."""
        slices, base = self.score_slices(query)
        sure, tied = np.zeros_like(self.valid), self.valid.copy()
        if without >= 0:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        need = min(k, int(np.bitwise_count(tied).sum()))
        for s in slices[::-1]:
            above = tied & s
            n = int(np.bitwise_count(above).sum())
            if n > need:
                tied = above
            else:
                sure |= above
                need -= n
                tied &= ~s
            if not need:
                break
        rows = np.concatenate([self._rows(sure), self._rows(tied)[:need]])
        rows.sort()
        bits = slices[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        if len(slices) < 62 and abs(base) < 2**62:
            return rows, base + (bits.astype(np.int64) << np.arange(len(slices))[:, None]).sum(0)
        # Partial sums may exceed 64 bits where the score doesn't; a score that does is an error.
        sums = [base + sum(int(b) << place for place, b in enumerate(column)) for column in bits.T]
        return rows, np.array(sums, np.int64)

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best other rows for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; scores are inner products of
    ``quantised`` components, and the smaller ``vec_id`` wins ties.  All rows
    that can take part are candidates but the query itself; shorter vectors
    count as filled up with zeros.  Rows meet in blocks: every block of the
    index with every block of queries, each keeping ``k`` rows for a query.
    Rows without ``vec_id`` and repeats of one take no part.
    """
    rows = (vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("x"), is_query.alias("q"))
            .where("x IS NOT NULL AND vec_id IS NOT NULL").groupBy("vec_id")
            .agg(F.min(F.struct("x", "q")).alias("r")).select("vec_id", "r.*"))
    n, queries = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    cells = (rows.select("vec_id", "x", F.lit(False).alias("asks"), block.alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
             .unionByName(rows.where("q").select(
                 "vec_id", "x", F.lit(True).alias("asks"),
                 F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), group.alias("group"))))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("vec_id", kind="stable")
        width = max(map(len, cell["x"]))
        x = np.zeros((len(cell), width), np.int64)
        for i, v in enumerate(cell["x"]):
            x[i, :len(v)] = v
        asks, ids = cell["asks"].to_numpy(bool), cell["vec_id"].to_numpy()
        held = ids[~asks]
        out = []
        if len(held):
            index = SlicedIndex(x[~asks])
            for q, v in zip(ids[asks], x[asks]):
                own = int(np.searchsorted(held, q))
                at, score = index.best(v, k, own if own < len(held) and held[own] == q else -1)
                out.append(pd.DataFrame({"query_id": q, "vec_id": held[at], "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = cells.groupBy("block", "group").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
