"""Byte-level BPE encoding and decoding by merge replay over a block's vocabulary.

Texts are split by the tokenizer's pattern, and every distinct piece of a block
of texts is encoded once.  All pieces lie end to end in arrays of symbols; an
inverted index leads from each mergeable token pair to its positions, and the
merges are replayed in rank order over the whole vocabulary at once, each one
touching only the positions of its pair and their neighbours.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from .shared import shared

# How the rank files' tokenizer splits a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

NONE = np.int32(2**31 - 1)  # no merge
BLOCK_CHARS = 32_000_000
BATCH_TOKENS = 1_000_000
WINDOW = 512  # ranks whose merges are indexed at a time


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Ranks:
    """A vocabulary of byte strings with their ranks, which are also the merge order."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {t: i for i, t in enumerate(tokens)}
        pairs = [(rank[t[:i]] * len(tokens) + rank[t[i:]], r) for t, r in rank.items()
                 for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank]
        pairs.sort()
        self.keys = np.array([k for k, _ in pairs] + [2**62], np.int64)
        self.merged = np.array([r for _, r in pairs] + [NONE], np.int32)
        self.byte = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        self.two_bytes = np.array([rank.get(bytes([a, b]), NONE) for a in range(256)
                                   for b in range(256)], np.int32)

    @classmethod
    def read(cls, path: str) -> "Ranks":
        """Reads lines of base64 token and rank; ranks count up from 0."""
        with open(path, "rb") as f:
            pairs = sorted((int(r), base64.b64decode(t)) for t, r in map(bytes.split, f))
        if [r for r, _ in pairs] != list(range(len(pairs))):
            raise ValueError(f"{path}: ranks must count up from 0")
        return cls([t for _, t in pairs])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; NONE where it doesn't."""
        key = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)


def _distinct(at: np.ndarray) -> np.ndarray:
    """Sorted positions without repeats (sorting beats hashing here)."""
    at = np.sort(at)
    return at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Leftmost positions of a pair that don't overlap (as in a run of one letter)."""
    taken, skip = [], -1
    for p, q in zip(at.tolist(), after.tolist()):
        if p != skip:
            taken.append(p)
            skip = q
        else:
            skip = -1
    return np.array(taken, at.dtype)


def replay(ranks: Ranks, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces end to end, and the number of tokens of each piece."""
    if not pieces:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    size = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    data = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    n, end = len(data), np.cumsum(size) - 1
    sym = ranks.byte[data]
    sym[end] = -1  # between pieces nothing merges
    after = np.arange(1, n + 1, dtype=np.int32)
    before = np.arange(-1, n - 1, dtype=np.int32)
    after[-1] = n - 1
    pair = np.full(n, NONE, np.int32)  # rank of the pair that starts at each position
    pair[:-1] = ranks.two_bytes[data[:-1].astype(np.int32) * 256 + data[1:]]
    pair[end] = NONE
    pair[end - 1] = NONE
    mark = np.full(n, -1, np.int32)

    waiting: dict[int, list[np.ndarray]] = defaultdict(list)  # by window of ranks
    found = np.flatnonzero(pair != NONE).astype(np.int32)

    def index_by(width: int, at: np.ndarray, into: dict) -> None:
        """Files positions under the rank of their pair, divided by ``width``."""
        if not len(at):
            return
        key = pair[at] // width
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        cut = np.flatnonzero(key[1:] != key[:-1]) + 1
        for k, part in zip(key[np.r_[0, cut]].tolist(), np.split(at, cut)):
            into[k].append(part)

    index_by(WINDOW, found, waiting)
    windows = list(waiting)
    heapq.heapify(windows)
    while windows:
        w = heapq.heappop(windows)
        if w not in waiting:
            continue
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        at = _distinct(np.concatenate(waiting.pop(w)))
        index_by(1, at[pair[at] // WINDOW == w], index)
        todo, later = list(index), []
        heapq.heapify(todo)
        while todo:
            r = heapq.heappop(todo)
            if r not in index:
                continue
            parts = index.pop(r)
            at = parts[0] if len(parts) == 1 else _distinct(np.concatenate(parts))
            at = at[pair[at] == r]
            if not len(at):
                continue
            right = after[at]
            mark[at] = r
            if (mark[right] == r).any():
                mark[at] = -1
                at = _apart(at, right)
                right = after[at]
            else:
                mark[at] = -1
            sym[at] = r
            sym[right] = -2
            pair[right] = NONE
            beyond = after[right]
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            touched = np.concatenate([left[left >= 0], at])
            touched = touched[sym[touched] >= 0]
            new = pair[touched] = ranks.lookup(sym[touched], sym[after[touched]])
            near = new // WINDOW <= w
            if near.any():
                fresh = _distinct(touched[near])
                ahead = set(index)
                index_by(1, fresh, index)
                for k in index.keys() - ahead:
                    heapq.heappush(todo, k)
            later.append(touched[~near & (new != NONE)])
        if later:
            more: dict[int, list[np.ndarray]] = defaultdict(list)
            rest = _distinct(np.concatenate(later))
            index_by(WINDOW, rest[pair[rest] != NONE], more)
            for k, parts in more.items():
                if k not in waiting:
                    heapq.heappush(windows, k)
                waiting[k].extend(parts)
    alive = sym >= 0
    total = np.cumsum(alive)
    return sym[alive], np.diff(total[end], prepend=0)


class Encoder:
    """Encodes blocks of texts with one vocabulary replay for each block."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.whole = {t: i for i, t in enumerate(ranks.tokens)}
        self.bytes = np.frombuffer(b"".join(ranks.tokens), np.uint8)
        self.length = np.fromiter(map(len, ranks.tokens), np.int64, len(ranks.tokens))
        self.start = np.cumsum(self.length) - self.length

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of every text, in order."""
        number: dict[str, int] = defaultdict()
        number.default_factory = number.__len__
        held = [np.fromiter(map(number.__getitem__, self.split(t)), np.int32) for t in texts]
        pieces = [p.encode("utf-8") for p in number]
        del number
        # A piece that is a token as it stands is not merged.
        single = np.fromiter((self.whole.get(p, -1) for p in pieces), np.int32, len(pieces))
        whole = single >= 0
        ids, size = replay(self.ranks, [p for p, w in zip(pieces, whole) if not w])
        length = np.ones(len(pieces), np.int64)
        length[~whole] = size
        start = np.empty(len(pieces), np.int64)
        start[~whole] = np.cumsum(size) - size
        start[whole] = len(ids) + np.arange(whole.sum())
        ids = np.concatenate([ids, single[whole]])
        for h in held:
            yield _gather(ids, start[h], length[h])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return _gather(self.bytes, self.start[ids], self.length[ids]).tobytes()


def _gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start`` and have ``length``, end to end."""
    end = np.cumsum(length)
    return values[np.repeat(start - end + length, length) + np.arange(end[-1] if len(end) else 0)]


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list, list]]:
    """(ids, texts) of successive documents that hold ``limit`` characters or more together."""
    keys, texts, size = [], [], 0
    for b in batches:
        keys += b.column("doc_id").to_pylist()
        more = [t or "" for t in b.column("text").to_pylist()]
        texts += more
        size += sum(map(len, more))
        if size >= limit:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def encode_documents(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """(doc_id, ids) of every document, and with ``decode`` the ``decoded`` bytes of the ids.

    ``path`` names a rank file that the calling process can read; it is
    broadcast (about 2 MB for 50,000 tokens).  Whole texts are encoded, without
    special tokens; null and empty texts have no ids.  Other columns are
    dropped and every input row gives one row, repeated rows too.
    """
    key = docs.schema["doc_id"].dataType
    schema = StructType([StructField("doc_id", key), StructField("ids", ArrayType(IntegerType()))]
                        + [StructField("decoded", BinaryType())] * decode)
    ranks = shared(docs.sparkSession, Ranks.read(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks())

        def batch(keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
            columns = {"doc_id": pa.array(keys, to_arrow_type(key)),
                       "ids": pa.ListArray.from_arrays(
                           np.cumsum([0, *map(len, ids)]).astype(np.int32), np.concatenate(ids))}
            if decode:
                columns["decoded"] = pa.array(map(encoder.decode, ids), pa.binary())
            return pa.RecordBatch.from_pydict(columns)

        for keys, texts in _blocks(batches, BLOCK_CHARS):
            at, ids, size = 0, [], 0
            for x in encoder.encode(texts):
                ids.append(x)
                size += len(x)
                if size >= BATCH_TOKENS:
                    yield batch(keys[at:at + len(ids)], ids)
                    at, ids, size = at + len(ids), [], 0
            if ids:
                yield batch(keys[at:], ids)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
