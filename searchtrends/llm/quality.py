"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words.  Every passage of the whole text
is encoded from its make-up of characters and words; a gated attention layer,
learned from labels of whole documents only, weighs the passages, and the
weighted representation is scored.  One spoilt passage can therefore decide
the score of a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_documents

PASSAGE_WORDS = 64

# Classes of bytes whose shares describe a passage: one for each group, one for
# other bytes of ASCII, one for bytes of longer UTF-8 characters.
BYTE_GROUPS = [b" ", b"\t\n\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)),
               b"0123456789", b".", b",", b"!?", b"|", b"#$%&*", b"<>{}[]=/\\", b"'\"-();:"]
_OTHER, _WIDE = len(BYTE_GROUPS), len(BYTE_GROUPS) + 1
N_FEATURES = len(BYTE_GROUPS) + 2 + 4


def _byte_classes() -> np.ndarray:
    table = np.full(256, _OTHER, np.int64)
    for k, group in enumerate(BYTE_GROUPS):
        table[list(group)] = k
    table[128:] = _WIDE
    return table


BYTE_CLASS = _byte_classes()


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features for each passage; a text without words is one passage of zeros.

    Features: the share of each class of bytes, the share of distinct words,
    the share of words that repeat the word before, the mean word length and
    the fill of the passage.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    n = -(-len(words) // PASSAGE_WORDS)
    cls = BYTE_CLASS[np.frombuffer(data, np.uint8)]
    blank = cls <= 1
    start = ~blank
    start[1:] &= blank[:-1]
    passage = np.maximum(np.cumsum(start) - 1, 0) // PASSAGE_WORDS
    k = _WIDE + 1
    counts = np.bincount(passage * k + cls, minlength=n * k)[: n * k].reshape(n, k)
    size = np.maximum(counts.sum(1), 1)
    out = np.zeros((n, N_FEATURES), np.float32)
    out[:, :k] = np.sqrt(counts / size[:, None])
    for i in range(n):
        part = words[i * PASSAGE_WORDS:(i + 1) * PASSAGE_WORDS]
        out[i, k] = len(set(part)) / len(part)
        out[i, k + 1] = sum(map(bytes.__eq__, part[1:], part)) / len(part)
        out[i, k + 2] = min(size[i] / len(part) / 16, 4)
        out[i, k + 3] = len(part) / PASSAGE_WORDS
    return out


class GatedAttention:
    """Scores bags of passage features; parameters are plain arrays."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: dict[str, np.ndarray]):
        self.mean, self.scale, self.weights = mean, scale, weights

    @staticmethod
    def _forward(w: dict, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple:
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t = np.tanh(h @ w["signal"])
        g = 1 / (1 + np.exp(-(h @ w["gate"])))
        a = (t * g) @ w["attend"]
        a = np.exp(a - np.maximum.reduceat(a, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))
        return h, t, g, a, z, p

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(b) for b in bags])
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(self.weights, x, np.cumsum(sizes) - sizes,
                             np.repeat(np.arange(len(bags)), sizes))[-1]

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 150,
            rate: float = 0.03, decay: float = 1e-4, seed: int = 7) -> "GatedAttention":
        """Full-batch Adam on the cross-entropy of document labels."""
        flat = np.concatenate(bags).astype(np.float64)
        mean, scale = flat.mean(0), flat.std(0) + 1e-3
        x, y = (flat - mean) / scale, np.asarray(labels, np.float64)
        sizes = np.array([len(b) for b in bags])
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        r = np.random.default_rng(seed)
        w = {"encode": r.normal(0, 0.3, (x.shape[1], hidden)), "encode0": np.zeros(hidden),
             "signal": r.normal(0, 0.3, (hidden, 8)), "gate": r.normal(0, 0.3, (hidden, 8)),
             "attend": r.normal(0, 0.3, 8), "score": r.normal(0, 0.3, hidden),
             "score0": np.zeros(1)}
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        for step in range(1, steps + 1):
            h, t, g, a, z, p = cls._forward(w, x, starts, bag)
            ds = (p - y) / len(y)
            dz = ds[:, None] * w["score"]
            da = (h * dz[bag]).sum(1)
            da = a * (da - np.add.reduceat(a * da, starts)[bag])
            dt = da[:, None] * w["attend"] * g * (1 - t * t)
            dg = da[:, None] * w["attend"] * t * g * (1 - g)
            dh = a[:, None] * dz[bag] + dt @ w["signal"].T + dg @ w["gate"].T
            dh *= 1 - h * h
            grads = {"encode": x.T @ dh, "encode0": dh.sum(0), "signal": h.T @ dt,
                     "gate": h.T @ dg, "attend": (t * g).T @ da, "score": z.T @ ds,
                     "score0": ds.sum(keepdims=True)}
            for k, grad in grads.items():
                grad = grad + decay * w[k]
                first[k] += 0.1 * (grad - first[k])
                second[k] += 0.001 * (grad * grad - second[k])
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return cls(mean, scale, w)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                per_class: int = 1500, max_passages: int = 128) -> GatedAttention | None:
    """Learns from at most ``per_class`` labelled documents of each class.

    Fitting looks at no more than ``max_passages`` passages of a document,
    spread evenly over it; that and ``per_class`` bound what reaches the
    driver.  None if the labels don't show both classes.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            bags = []
            for text in b["text"]:
                x = encode_passages(text)
                if len(x) > max_passages:
                    x = x[np.linspace(0, len(x) - 1, max_passages).astype(int)]
                bags.append(x.tobytes())
            yield pd.DataFrame({"bag": bags, "label": b["label"]})

    rows = (labelled_documents(docs, labels, label, per_class)
            .mapInPandas(encode, "bag binary, label int").collect())
    y = np.array([r["label"] for r in rows])
    if len(set(y.tolist())) < 2:
        return None
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["bag"], y[i]))  # the same sums on every run
    bags = [np.frombuffer(rows[i]["bag"], np.float32).reshape(-1, N_FEATURES) for i in order]
    return GatedAttention.fit(bags, y[order])


def score_quality(docs: DataFrame, model: GatedAttention | None,
                  score: str = "score") -> DataFrame:
    """Adds ``score``, the probability of label 1, to every document.

    Null and empty texts are scored as one empty passage.  Without a model
    every document scores 0.5.  All other columns are kept; a column that
    already has the name ``score`` is replaced.
    """
    docs = docs.drop(score)
    if model is None:
        return docs.withColumn(score, F.lit(0.5))

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(model.scores([encode_passages(t) for t in texts])
                            if len(texts) else [], dtype="float64")

    return docs.withColumn(score, scored("text"))
