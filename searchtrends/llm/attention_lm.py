"""Scoring texts with a small causal self-attention model.

A text is read as its words in lower case and an end mark.  The words that the
training texts use most have an id each; all others are encoded into subword
ids.  The model reads ids and predicts the next one by turns in a binary tree, where
ids of the same kind that keep the same company (of one language, say) lie together.
Windows overlap, so that every id is scored once and, but for the beginning of
a text, with at least half a window of context.  Counts and company come from all
training texts, and the attention weights learn from each of their ids once, however
large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bpe import SPLIT_PATTERN, Ranks, _gather
from .shared import lent
from .stored import stored

WINDOW, WIDTH = 32, 16
TOPICS, COMPANIONS = 8, 104  # groups of ids by company, and frequent ids whose company tells them apart
TOP_LEVELS = 5  # of the tree of classes
FREQUENT = 50_000  # words with an id of their own
COUNTED = 250_000  # words whose counts every task has
TURNS, COPY_WINDOWS = 4, 100_000  # turns of training, and windows that a copy of the model learns from in each
UNITS, COMPANY_UNITS = 2.0**20, 2.0**6  # whole parts of 1 in which tasks send moves and company
COMPANY_IDS = 2**24  # ids after which a task sends the company it has gathered


def _listed(words: pa.Array) -> list[bytes]:
    """The words as a list; by way of numpy this is several times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def _held_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of stored texts one after the other, and how many each text has."""
    return np.frombuffer(b"".join(_listed(column)), np.int32), pc.binary_length(column).to_numpy() // 4


def _split(flat: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Runs of ``flat`` that have ``size``."""
    return np.split(flat, np.cumsum(size)[:-1]) if len(size) else []


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII blanks, with A-Z in lower case.

    Returns how many words each text has, all texts' words one after the other as
    positions in an array of distinct words, and that array.
    """
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    lists = pc.ascii_split_whitespace(plain)
    words = lists.flatten().dictionary_encode()
    size, at = pc.list_value_length(lists).to_numpy(), words.indices.to_numpy()
    blank = pc.binary_length(plain).to_numpy() == 0  # splits into one empty word
    if blank.any():
        size = np.where(blank, 0, size)
        at = at[at != pc.index(words.dictionary, "").as_py()]
    return size, at, words.dictionary.cast(pa.binary())


class SubwordIds(dict):
    """Ids of words: one for a frequent word, else those of its subwords with a blank before it.

    The end mark follows the ``tokens``, and the ``frequent`` words follow it.
    Words that were met before are remembered.  Each word's ids are the bytes of
    32-bit numbers, which take little memory and are quickly joined to a text's.
    """

    def __init__(self, tokens: list[bytes], frequent: list[bytes]):
        self.end = len(tokens)
        self.known = {w: np.int32(self.end + 1 + i).tobytes() for i, w in enumerate(frequent)}
        super().__init__(self.known)
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
            t: i for i, t in enumerate(tokens)}).encode_ordinary
        self.begins = np.array([t[:1] == b" " for t in tokens])

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = np.array(self.encode(" " + word.decode("utf-8", "replace")), np.int32).tobytes()
        return ids

    def meet(self, words: list[bytes]) -> None:
        """Encodes the words that are new, all in one text, which is faster than one by one.

        Each begins with a blank, and subwords don't reach across it.  Words that hold
        other blanks, which could merge with it, are left for when they are asked for.
        """
        if len(self) > 300_000:
            self.clear()
            self.update(self.known)
        new = {w: t for w in words if w not in self and (t := w.decode("utf-8", "replace")).split() == [t]}
        if new:
            ids = np.array(self.encode(" " + " ".join(new.values())), np.int32)
            at, ids = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), None], ids.tobytes()
            self.update(zip(new, [ids[a:b] for a, b in zip(at, at[1:])]))

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        return self.of_words(*text_words(texts))

    def of_words(self, size: np.ndarray, at: np.ndarray, words: pa.Array) -> list[np.ndarray]:
        """Ids of texts that ``text_words`` has split, each with the end mark; every distinct word is looked up once."""
        words = _listed(words)
        self.meet(words)
        held = [*map(self.__getitem__, words), np.int32(self.end).tobytes()]
        length = np.array([*map(len, held)]) // 4
        ends = np.cumsum(size)
        at = np.insert(at, ends, len(words))
        flat = _gather(np.frombuffer(b"".join(held), np.int32), (np.cumsum(length) - length)[at], length[at])
        return np.split(flat, np.cumsum(length[at])[ends + np.arange(len(ends))][:-1]) if len(size) else []


def text_windows(ids: np.ndarray, blank: int) -> np.ndarray:
    """Rows of WINDOW + 1 ids that advance by half a window.

    The row before the text is filled with ``blank``, so each row's second half
    holds ids that no other row scores; behind the end stands ``blank`` too.
    """
    half = WINDOW // 2
    n = -(-len(ids) // half)
    padded = np.full(half * (n + 1) + 1, blank, np.int32)
    padded[half + 1:half + 1 + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)[::half]


def _run_sums(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of runs of rows that begin at ``first``; two numbers are added at a time, as one complex number."""
    return np.add.reduceat(rows.view(np.complex64), first).view(np.float32)


def _cost(odds: np.ndarray) -> np.ndarray:
    """Minus the log probability of what has these log odds."""
    return np.log1p(np.exp(-np.abs(odds))) - np.minimum(odds, 0)


class AttentionModel:
    """One causal attention layer over token ids.

    Every id is a class.  A class is predicted by turns to the left or right in a
    binary tree over all classes.  Classes of one topic and kind lie side by side, and
    each node halves what its classes count, so frequent ids take few turns;
    ``of_id`` leads from ids to classes.
    All trained numbers are rows of one table, so that tasks can train copies
    of a model and the changes of each row can be averaged.
    """

    def __init__(self, counts: np.ndarray, topic: np.ndarray, kind: np.ndarray):
        self.classes = len(counts)
        order = np.lexsort((-counts, kind, topic))
        self.of_id = np.empty(self.classes, np.int32)
        self.of_id[order] = np.arange(self.classes)
        self._plant(np.concatenate([[0], np.cumsum(counts[order] + 1.0)]))
        r, parts = np.random.default_rng(5), {
            "embed": (self.classes + 1, 0.3), "place": (WINDOW, 0.1), "q": (WIDTH, 0.3), "k": (WIDTH, 0.3),
            "v": (WIDTH, 0.3), "node": (self.classes - 1, 0)}
        self.first = dict(zip(parts, np.cumsum([0, *(n for n, _ in parts.values())]).tolist()))
        self.end = {name: self.first[name] + n for name, (n, _) in parts.items()}
        self.table = np.concatenate([r.normal(0, x, (n, WIDTH)) for n, x in parts.values()]).astype(np.float32)
        self.squares = np.zeros(len(self.table), np.float32)  # of each row's gradients, summed up
        self.mask = np.tri(WINDOW, dtype=np.float32)

    def _plant(self, until: np.ndarray) -> None:
        """Grows the tree; ``until`` has what the classes before each one count, and the total.

        Node i parts classes up to i from those behind; ``share`` has the log odds of a turn to
        the right.  The ``top`` nodes are above so many classes that all their odds are computed for
        each: ``side`` is 1 where a class lies to the right, -1 to the left, 0 elsewhere.
        It has a row for each ``block`` of classes that the top nodes don't part.
        ``path`` has the other nodes above each class, one class after the other.
        """
        low, high = np.array([0]), np.array([self.classes])
        self.share, top, above, below = np.zeros(self.classes - 1, np.float32), [], [], []
        side = np.zeros((self.classes, 2 ** TOP_LEVELS - 1), np.int8)
        for level in range(self.classes):
            cut = np.clip(np.searchsorted(until, (until[low] + until[high]) / 2), low + 1, high - 1)
            self.share[cut - 1] = np.log((until[high] - until[cut]) / (until[cut] - until[low]))
            if level < TOP_LEVELS:
                for i, (a, b, c) in enumerate(zip(low, cut, high), len(top)):
                    side[a:b, i], side[b:c, i] = -1, 1
                top += (cut - 1).tolist()
            else:
                size = high - low
                above.append(np.repeat(cut - 1, size))
                below.append(np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size))
            low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
            some = np.flatnonzero(high - low > 1)
            low, high = low[some], high[some]
            if not len(low):
                break
        self.top, new = np.array(top), np.append(True, (side[1:] != side[:-1]).any(1))
        self.block, self.side = np.cumsum(new) - 1, side[new, :len(top)].astype(np.float32)
        below = np.concatenate([np.zeros(0, np.int64), *below])
        self.path = np.concatenate([np.zeros(0, np.int64), *above])[np.argsort(below, kind="stable")].astype(np.int32)
        self.depth = np.bincount(below, minlength=self.classes)
        self.path_at = np.cumsum(self.depth) - self.depth

    def part(self, name: str) -> np.ndarray:
        return self.table[self.first[name]:self.end[name]]

    def _attend(self, seen: np.ndarray, since: int = 0) -> tuple:
        """What the model knows at each place from ``since`` on, last, and how it got there."""
        x = self.part("embed").take(seen, 0) + self.part("place")
        xs = x[:, since:]
        q, k, v = ((y.reshape(-1, WIDTH) @ self.part(name)).reshape(y.shape)
                   for y, name in ((xs, "q"), (x, "k"), (x, "v")))
        a = (q * np.float32(WIDTH ** -0.5)) @ k.transpose(0, 2, 1)
        np.exp(np.clip(a, -80, 80, out=a), out=a)
        a *= self.mask[since:]
        a /= a.sum(-1, keepdims=True)
        return x, q, k, v, a, xs + a @ v

    def _top_odds(self, h: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sides of the classes ``then`` at the top nodes, and the log odds of turning there."""
        side = self.side.take(self.block.take(then), 0)
        return side, (h @ self.part("node")[self.top].T + self.share[self.top]) * side

    def _path_odds(self, h: np.ndarray, then: np.ndarray) -> tuple:
        """The turns below the top nodes: their rows of ``h``, those rows, the nodes, their vectors,
        the sides of the classes ``then``, and the log odds of turning there."""
        n = self.depth.take(then)
        rows = np.repeat(np.arange(len(then)), n)
        nodes = self.path.take(np.arange(len(rows)) + np.repeat(self.path_at.take(then) - np.cumsum(n) + n, n))
        known, vectors = h.take(rows, 0), self.part("node").take(nodes, 0)
        side = np.where(then.take(rows) > nodes, np.float32(1), np.float32(-1))
        return rows, known, nodes, vectors, side, (np.einsum("ij,ij->i", known, vectors) + self.share.take(nodes)) * side

    def log_probabilities(self, h: np.ndarray, then: np.ndarray) -> np.ndarray:
        """Log probability of the class ``then`` for each row of ``h``."""
        out = np.empty(len(h))
        for at in range(0, len(h), 2048):  # small enough for the processor's cache
            some, classes = h[at:at + 2048], then[at:at + 2048]
            side, odds = self._top_odds(some, classes)
            rows, *_, below = self._path_odds(some, classes)
            out[at:at + 2048] = -(np.abs(side) * _cost(odds)).sum(1) - np.bincount(rows, _cost(below), len(some))
        return out

    def _move(self, at: np.ndarray | slice, g: np.ndarray, rate: float) -> None:
        """Adagrad with one step size for each row of the table."""
        self.squares[at] += np.einsum("ij,ij->i", g, g) / WIDTH
        self.table[at] -= g * (rate / np.sqrt(self.squares[at] + np.float32(1e-8)))[:, None]

    def _losses(self, h: np.ndarray, then: np.ndarray) -> tuple[np.ndarray, list]:
        """Gradients of the cross-entropy of ``then``: by ``h``, and (rows, gradient) of the table."""
        side, odds = self._top_odds(h, then)
        wrong = -side / (1 + np.exp(np.minimum(odds, 80)))
        dh, moves = wrong @ self.part("node")[self.top], [(self.top + self.first["node"], wrong.T @ h)]
        rows, known, nodes, vectors, side, odds = self._path_odds(h, then)
        if len(rows):
            wrong = (-side / (1 + np.exp(np.minimum(odds, 80))))[:, None]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            dh[rows[first]] += _run_sums(wrong * vectors, first)
            moves.append(self._by_row("node", nodes, wrong * known))
        return dh, moves

    def _by_row(self, name: str, at: np.ndarray, g: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of a part that ``at`` names, and the sums of their gradients ``g``."""
        order = np.argsort(at)
        at = at.take(order)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        return at[first] + self.first[name], _run_sums(g.take(order, 0), first)

    def fit(self, windows: np.ndarray, rate: float = 0.1, batch: int = 96) -> "AttentionModel":
        """Learns what follows each place of rows of WINDOW + 1 classes, once in the given order."""
        for at in range(0, len(windows), batch):
            seen, then = windows[at:at + batch, :-1], windows[at:at + batch, 1:]
            x, q, k, v, a, h = self._attend(seen)
            real = then < self.classes  # places behind the end of a text don't count
            dh = np.zeros_like(h)
            dh[real], moves = self._losses(h[real], then[real])
            da = dh @ v.transpose(0, 2, 1)
            ds = a * (da - (a * da).sum(-1, keepdims=True)) / np.float32(WIDTH ** 0.5)
            grads = {"q": ds @ k, "k": ds.transpose(0, 2, 1) @ q, "v": a.transpose(0, 2, 1) @ dh}
            dx = dh + sum(g @ self.part(name).T for name, g in grads.items())
            flat = x.reshape(-1, WIDTH).T
            moves += [(slice(self.first[name], self.end[name]), flat @ g.reshape(-1, WIDTH))
                      for name, g in grads.items()]
            moves.append((slice(self.first["place"], self.end["place"]), dx.sum(0)))
            moves.append(self._by_row("embed", seen.ravel(), dx.reshape(-1, WIDTH)))
            for rows, g in moves:
                self._move(rows, g, rate)
        return self

    def windows(self, ids: np.ndarray) -> np.ndarray:
        """The windows of a text as classes, where ``classes`` itself is the blank."""
        return text_windows(self.of_id[ids], self.classes)

    def lessons(self, texts: list[np.ndarray]) -> np.ndarray:
        """Windows to learn from, in random order, where every id of the texts follows once."""
        rows = np.concatenate([self.windows(t)[::-2] for t in texts])
        return rows[np.random.default_rng(7).permutation(len(rows))]

    def log10_likelihoods(self, texts: list[np.ndarray], batch: int = 128) -> np.ndarray:
        """log10 of the probability of each text's ids."""
        rows = [self.windows(t) for t in texts]
        flat, half = np.concatenate(rows), WINDOW // 2
        score = np.empty(len(flat))
        for at in range(0, len(flat), batch):
            part = flat[at:at + batch]
            h, then = self._attend(part[:, :-1], half)[-1], part[:, half + 1:]
            real = then < self.classes
            got = np.zeros(then.shape)
            got[real] = self.log_probabilities(h[real], then[real])
            score[at:at + batch] = got.sum(1)
        first = np.cumsum([0, *map(len, rows)])[:-1]
        return np.add.reduceat(score, first) / np.log(10)


def topics(company: np.ndarray, counts: np.ndarray, steps: int = 10) -> np.ndarray:
    """Groups ids by the direction of their ``company`` (k-means that starts from frequent ids)."""
    company = company / (np.linalg.norm(company, axis=1, keepdims=True) + 1e-9)
    often = company[np.argsort(-counts, kind="stable")[:2000]]
    centres = often[:1]
    while len(centres) < TOPICS:  # the id that is farthest from all centres so far
        centres = np.concatenate([centres, often[(often @ centres.T).max(1).argmin()][None]])
    for _ in range(steps):
        group = (company @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        for g in set(group.tolist()):
            centres[g] = np.average(company[group == g], axis=0, weights=np.sqrt(counts[group == g] + 1))
    return group


def _sums(rows: np.ndarray, values: np.ndarray, units: float) -> dict[str, pa.Array]:
    """Rows of numbers in whole units: their sums don't depend on the order."""
    whole = np.rint(values * units).astype(np.int32)
    return {"row": pa.array(rows, pa.int64()), "part": pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * WIDTH, pa.int32()), pa.array(whole.ravel()))}


def _summed(df: DataFrame, units: float, *more: Column) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The rows that tasks gave, the sums of what they gave for each, and the results of ``more`` aggregates."""
    got = df.groupBy("row").agg(*more, *[F.sum(F.get("part", F.lit(i))).alias(f"s{i}") for i in range(WIDTH)]).toArrow()
    return got["row"].to_numpy(), np.stack([got[f"s{i}"].to_numpy() for i in range(WIDTH)], 1) / units, got


def id_company(texts: DataFrame, counts: np.ndarray) -> DataFrame:
    """The company of each id ``row``: how often the most frequent ids occur in the texts around it.

    It is summed over all texts.  The frequent ids' shares are projected to WIDTH
    numbers, which keeps their distances nearly as they are.
    """
    column = np.full(len(counts), COMPANIONS)
    often = np.argsort(-counts, kind="stable")[:COMPANIONS]
    column[often] = np.arange(len(often))
    to = np.random.default_rng(3).normal(0, WIDTH ** -0.5, (COMPANIONS, WIDTH))
    column = texts.sparkSession.sparkContext.broadcast(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = column.value
        company, read = np.zeros((WIDTH, len(columns))), 0

        def gathered() -> pa.RecordBatch:
            some = np.flatnonzero(company.any(0))
            return pa.RecordBatch.from_pydict(_sums(some, company.T[some], COMPANY_UNITS))

        for b in batches:
            for at in range(0, b.num_rows, 1000):
                flat, size = _held_ids(b.slice(at, 1000).column("ids"))
                row = np.repeat(np.arange(len(size)), size)
                shares = np.bincount(row * (COMPANIONS + 1) + columns[flat], minlength=len(size) * (COMPANIONS + 1))
                profile = np.sqrt(shares.reshape(len(size), -1)[:, :COMPANIONS] / size[:, None]) @ to
                for i in range(WIDTH):
                    company[i] += np.bincount(flat, profile[row, i], len(columns))
                read += len(flat)
                if read > COMPANY_IDS:
                    yield gathered()
                    company[:], read = 0, 0
        yield gathered()

    return texts.select("ids").mapInArrow(run, "row long, part array<int>")


def train(model: AttentionModel, texts: DataFrame, n: int) -> AttentionModel:
    """Trains on all texts, of about ``n`` windows, in TURNS turns that read a part of them each.

    In a turn, copies of the model train on about COPY_WINDOWS windows each.  A row of
    the table then moves by the average of the copies that changed it, so the
    driver holds nothing but the model, however many texts there are.
    """
    copies = -(-n // (TURNS * COPY_WINDOWS)) or 1
    texts = texts.select("key", "ids")
    for turn in range(TURNS):
        with lent(texts.sparkSession, model) as start:
            def run(part: pa.Table) -> pa.Table:
                part, m = part.sort_by([("key", "ascending"), ("ids", "ascending")]), start()
                table, squares = m.table.copy(), m.squares.copy()
                m.fit(m.lessons([x for c in part["ids"].chunks for x in _split(*_held_ids(c))]))
                some = np.flatnonzero(m.squares != squares)
                grown = np.rint((m.squares - squares)[some] * UNITS).astype(np.int64)
                return pa.table({**_sums(some, (m.table - table)[some], UNITS), "squares": pa.array(grown)})

            moved = (texts.where(F.pmod("key", F.lit(TURNS)) == turn)
                     .groupBy(F.pmod(F.shiftright("key", 2), F.lit(copies)))
                     .applyInArrow(run, "row long, part array<int>, squares long"))
            at, moves, got = _summed(moved, UNITS, F.count("*").alias("n"), F.sum("squares").alias("squares"))
        n_copies = got["n"].to_numpy()
        model.table[at] += (moves / n_copies[:, None]).astype(np.float32)
        model.squares[at] += (got["squares"].to_numpy() / UNITS / n_copies).astype(np.float32)
    return model


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c) of all texts; tasks add up what they read before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array(list(total), pa.binary()),
                                               "n": pa.array(list(total.values()), pa.int64())})

        total: dict[bytes, int] = {}
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                _, found, words = text_words(b.slice(at, 1000).column("text"))
                for w, n in zip(_listed(words), np.bincount(found, minlength=len(words)).tolist()):
                    if n:
                        total[w] = total.get(w, 0) + n
                if len(total) > 500_000:
                    yield rows()
                    total.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def most_frequent(counts: DataFrame, n: int) -> tuple[list[bytes], list[int]]:
    """The ``n`` words that count most, and what they count."""
    got = counts.orderBy(F.desc("c"), "word").limit(n).toArrow()
    return got["word"].to_pylist(), got["c"].to_pylist()


def encode_texts(docs: DataFrame, known: Callable[[], tuple], cells: float) -> DataFrame:
    """Splits and encodes every text once, for all that follows.

    ``known`` gives the tokens, the words with an id of their own, and words with their counts.
    Returns ``doc_id``, ``held_out``, a ``key`` that mixes the texts, the ``ids`` (bytes of 32-bit
    numbers), the number of ``words``, how many of them have a known count (``often``), the log10
    probability of those (``base``), and the other words (``rare``).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, frequent, (often, c) = known()
        ids, shares = SubwordIds(tokens, frequent), dict(zip(often, np.log10((np.array(c) + 1) / cells).tolist()))
        for b in batches:
            for at in range(0, b.num_rows, 1000):
                part = b.slice(at, 1000)
                size, found, words = text_words(part.column("text"))
                share = np.array([shares.get(w, 1.0) for w in _listed(words)] + [1.0])[found]
                row, rare = np.repeat(np.arange(len(size)), size), share > 0
                n_rare = np.bincount(row[rare], minlength=len(size))
                yield pa.RecordBatch.from_pydict({
                    **{name: part.column(name) for name in ("doc_id", "held_out", "key")},
                    "ids": pa.array([x.tobytes() for x in ids.of_words(size, found, words)], pa.binary()),
                    "words": pa.array(size, pa.int64()), "often": pa.array(size - n_rare, pa.int64()),
                    "base": pa.array(np.bincount(row, np.where(rare, 0, share), len(size)), pa.float64()),
                    "rare": pa.ListArray.from_arrays(np.cumsum([0, *n_rare]).astype(np.int32),
                                                     words.take(pa.array(found[rare])))})

    return docs.select("doc_id", "held_out", F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
        run, "doc_id long, held_out boolean, key long, ids binary, words long, often long, base double, "
             "rare array<binary>")

def count_ids(counts: DataFrame, known: Callable[[], tuple], n_ids: int) -> np.ndarray:
    """What each id counts, where ``counts`` has (word, c); every distinct word is encoded once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, total = SubwordIds(*known()[:2]), np.zeros(n_ids, np.int64)
        for b in batches:
            c, words = b.column("c").to_numpy(), _listed(b.column("word"))
            ids.meet(words)
            held = [ids[w] for w in words]
            np.add.at(total, np.frombuffer(b"".join(held), np.int32), np.repeat(c, [len(x) // 4 for x in held]))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(some), "c": pa.array(total[some])})

    total = np.zeros(n_ids)
    for r in counts.mapInArrow(run, "id long, c long").groupBy("id").agg(F.sum("c").alias("c")).collect():
        total[r["id"]] = r["c"]
    return total


def fit_attention(texts: DataFrame, total: np.ndarray, tokens: list[bytes], ends: int) -> AttentionModel:
    """Trains the model on the ``ids`` of all texts, whose number is ``ends``.

    ``total`` has what each id counts in them.  The company of ids comes from all texts,
    and attention weights learn from all of them too.
    """
    # Kinds: whole words and the end mark, beginnings of words, continuations.
    kind = np.array([1 if t[:1] == b" " else 2 for t in tokens] + [0] * (len(total) - len(tokens)))
    company = np.zeros((len(total), WIDTH))
    some, sums, _ = _summed(id_company(texts, total), COMPANY_UNITS)
    company[some] = sums
    return train(AttentionModel(total, topics(company, total), kind), texts, int(total.sum()) // WINDOW + ends)


def score_texts(docs: DataFrame, held_out: Column, path: str) -> DataFrame:
    """Scores every whole text with word counts and with the attention model.

    Both learn from the rows where ``held_out`` is false.  Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end mark), ``n_known`` (those met
    in training), ``train_tokens``, ``base_score`` (log10 probability from
    word counts with one added) and ``score`` (log10 probability of the ids).
    Null texts count as empty, of which only the end mark is scored.  Every
    row is scored, also where ``doc_id`` is null or repeated; rows for which
    ``held_out`` is null count as held out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    counts = stored(word_counts(docs.where("NOT held_out")), "word-counts")
    size = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    ends = docs.where("NOT held_out").count()
    total, distinct = size["n"] + ends, size["v"] + (ends > 0)
    cells = float(total + distinct + 1)
    often, tokens = most_frequent(counts, COUNTED), Ranks.read(path).tokens
    frequent = [w for w, c in zip(*(x[:FREQUENT] for x in often)) if c >= 5]
    # Frequent words are looked up in the tasks, so only the others take part in a join.
    with lent(docs.sparkSession, (tokens, frequent, often)) as known:
        n_of_id = count_ids(counts, known, len(tokens) + 1 + len(frequent))
        texts = stored(encode_texts(docs, known, cells), "encoded")
    n_of_id[len(tokens)] = max(ends, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fitted()
        for b in batches:
            for at in range(0, b.num_rows, 200):
                part = b.slice(at, 200)
                yield pa.RecordBatch.from_pydict({
                    **{name: part.column(name) for name in part.schema.names if name != "ids"},
                    "score": model.log10_likelihoods(_split(*_held_ids(part.column("ids"))))})

    with lent(docs.sparkSession, fit_attention(texts.where("NOT held_out"), n_of_id, tokens, ends)) as fitted:
        scored = stored(texts.drop("key").mapInArrow(
            score, "doc_id long, held_out boolean, words long, often long, base double, rare array<binary>, score double")
            .withColumn("row", F.monotonically_increasing_id()), "scored")
    known = F.coalesce("c", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word"))
            .join(counts, "word", "left").groupBy("row")
            .agg(F.sum((known > 0).cast("long")).alias("rare_known"),
                 F.sum(F.log10((known + 1) / F.lit(cells))).alias("rare_base")))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"),
        (F.col("often") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) + math.log10((ends + 1) / cells)).alias("base_score"),
        "score")
