"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Everything is computed in whole numbers, so results don't depend on how rows
are spread over tasks.  The distances come from matrix products of limbs: whole
numbers are cut into pieces so small that a product of two pieces, summed over
a part, stays below 2^53.  Floating-point matrix multiplication is exact there,
and shifted sums of 64-bit integers put the pieces together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import shared

Codebooks = np.ndarray  # whole numbers by part, entry and position within the part
BATCH_ROWS = 4096
FAR = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """False for null vectors and those with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(components: np.ndarray, scale: float) -> np.ndarray:
    """floor(scale * x) of every component as 64-bit integers."""
    x = np.floor(components.astype(np.float64) * scale)
    if np.abs(x).max(initial=0) >= 2.0**62:
        raise ValueError("a component times the scale exceeds 2^62")
    return x.astype(np.int64)


def _limbs(a: np.ndarray, bits: int) -> list[np.ndarray]:
    """Pieces of ``bits`` bits, least first; the last one carries the sign."""
    peak = max(abs(int(a.min(initial=0))), int(a.max(initial=0)))
    last = peak.bit_length() // bits
    low = (1 << bits) - 1
    return [((a >> k * bits) & low if k < last else a >> k * bits).astype(np.float64) for k in range(last + 1)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, exact modulo 2^64."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if (i + j) * bits < 64:
                total += (x @ y.T).astype(np.int64) << (i + j) * bits
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the first of equals, and its squared distance."""
    def squares(m: np.ndarray) -> np.ndarray:
        return (m * m).sum(1)

    # Where a distance fits 64 bits, it is right even if the terms have wrapped around.
    distance = squares(points)[:, None] - 2 * exact_products(points, entries) + squares(entries)
    reach = float(np.abs(points).max(initial=0)) + float(np.abs(entries).max(initial=0))
    if reach**2 * points.shape[1] >= 2.0**62:
        rough = ((points[:, None].astype(np.float64) - entries) ** 2).sum(2)
        distance[rough >= 2.0**62] = FAR
        if (distance.min(1) == FAR).any():
            raise ValueError("a squared distance exceeds 2^62")
    index = distance.argmin(1)
    return index, distance[np.arange(len(points)), index]


def _parts(vectors: pa.Array, scale: float, parts: int) -> np.ndarray:
    """Whole numbers by vector, part and position."""
    sizes = vectors.value_lengths().to_numpy()
    if len(sizes) and (sizes.min() != sizes.max() or sizes[0] % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    flat = whole_numbers(vectors.flatten().to_numpy(zero_copy_only=False), scale)
    return flat.reshape(len(sizes), parts, -1)


def _batches(column: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(column), BATCH_ROWS):
        yield column.slice(start, BATCH_ROWS)


def first_codebooks(vectors: DataFrame, key: str, vector: str, scale: float, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the ``entries`` smallest keys."""
    rows = vectors.select(key, vector).orderBy(key, vector).limit(entries).collect()
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    return _parts(pa.array([r[1] for r in rows]), scale, parts).swapaxes(0, 1).copy()


def refined(vectors: DataFrame, vector: str, scale: float, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it.

    Tasks return one row for each number in the codebooks, whatever their size.
    """
    known = shared(vectors.sparkSession, books)
    parts, entries, length = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = known()
        count = np.zeros((parts, entries), np.int64)
        low, high = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for b in batches:
            for column in _batches(b.column(0)):
                points = _parts(column, scale, parts)
                for p in range(parts):
                    own = points[:, p]
                    index, _ = nearest(own, books[p])
                    count[p] += np.bincount(index, minlength=entries)
                    np.add.at(low[p], index, own & 0xFFFFFFFF)
                    np.add.at(high[p], index, own >> 32)
        used = np.repeat(count.ravel() > 0, length)
        yield pa.RecordBatch.from_pydict({
            "place": np.arange(books.size)[used], "n": np.repeat(count.ravel(), length)[used],
            "low": low.ravel()[used], "high": high.ravel()[used]})

    found = (vectors.select(vector).mapInArrow(sums, "place long, n long, low long, high long")
             .groupBy("place").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "low", "high")]))
    new = books.copy()
    for place, n, low, high in found.collect():
        new.flat[place] = ((int(high) << 32) + int(low)) // int(n)
    return new


def train_codebooks(vectors: DataFrame, key: str, vector: str, scale: float = 256, parts: int = 16,
                    entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks for ``encode``, fitted to all usable vectors.

    They start as the parts of the vectors with the smallest keys (fewer than
    ``entries`` if there are fewer vectors).  Each round moves every entry to
    the mean of the parts nearest to it; entries without any stay.
    """
    if entries > 256:
        raise ValueError("an index must fit a byte")
    vectors = vectors.where(usable(F.col(vector)))
    books = first_codebooks(vectors, key, vector, scale, parts, entries)
    for _ in range(rounds if books.size else 0):
        books = refined(vectors, vector, scale, books)
    return books


def encode(vectors: DataFrame, vector: str, books: Codebooks, scale: float = 256) -> DataFrame:
    """The usable rows of ``vectors`` with ``code``, a byte for each part, and ``error``.

    ``error`` is the sum of the squared distances to the entries chosen, in
    whole numbers.  Null vectors and those with a null or non-finite component
    are left out.  Columns of these two names are replaced, others stay.
    """
    rows = vectors.drop("code", "error").where(usable(F.col(vector)))
    known = shared(vectors.sparkSession, books)
    at = rows.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = known()
        for b in batches:
            for start in range(0, b.num_rows, BATCH_ROWS):
                part = b.slice(start, BATCH_ROWS)
                points = _parts(part.column(at), scale, len(books))
                found = [nearest(points[:, p], books[p]) for p in range(len(books))]
                code = np.stack([index for index, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in code], pa.binary()),
                     pa.array(np.sum([d for _, d in found], 0), pa.int64())],
                    [*part.schema.names, "code", "error"])

    names = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{names}, code binary, error long")


def codebooks_digest(books: Codebooks) -> str:
    """SHA-256 of all numbers in order, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
