"""Toxicity by weak supervision.

Many weak voters look at a text: word lists and word beginnings that labelled
toxic texts share, a short list of plain English insults, and patterns.  A
generative model learns how often each voter fires on toxic and on clean texts
and which voters repeat each other, without looking at labels, and turns the
votes into a probability for every sampled text.  A linear classifier on terms
is then trained on those probabilities and scores the whole corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_documents

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6)

# Plain English insults; one voter fires on any of them.
INSULTS = ["bastard", "clown", "coward", "crap", "creep", "cretin", "disgusting", "dumb", "fool",
           "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless"]
# Direct address of an insult, and an order to be silent or to leave.
PATTERNS = [re.compile(r"\b(?:you|your|you're|u|ur)\b(?:\W+\w+){0,3}\W+(?:" + "|".join(INSULTS) + ")"),
            re.compile(r"\b(?:shut up|go to hell|get lost|drop dead)\b")]

VOTERS_PER_KIND = 6


def word_terms(word: str) -> list[str]:
    """A word and its beginnings of 4 to 6 letters (marked ``*``)."""
    return [word] + [word[:n] + "*" for n in STEM_LENGTHS if len(word) > n]


def text_terms(text: str | None) -> set[str]:
    """Distinct terms of the lower-cased text."""
    return {t for w in set(WORD.findall((text or "").lower())) for t in word_terms(w)}


def copy_key(text: str | None) -> int:
    """Equal for most near copies: the least hash of the text's runs of three words."""
    w = (text or "").lower().split()
    return min((zlib.crc32(" ".join(w[i:i + 3]).encode("utf-8", "replace"))
                for i in range(max(1, len(w) - 2))), default=0)


def voter_of(term: str) -> int:
    """Mined terms are dealt over voters by kind (word, length of beginning) and hash."""
    kind = len(term) - 4 if term.endswith("*") else 0
    return kind * VOTERS_PER_KIND + zlib.crc32(term.encode()) % VOTERS_PER_KIND


N_MINED = (len(STEM_LENGTHS) + 1) * VOTERS_PER_KIND
QUIET = N_MINED + 1 + len(PATTERNS)  # the voter for "clean": it fires when no other does
N_VOTERS = QUIET + 1


def votes(text: str | None, hits: Iterable[str]) -> np.ndarray:
    """Which voters fire (1) on a text and which abstain (0), given its mined terms."""
    out = np.zeros(N_VOTERS)
    for t in hits:
        out[voter_of(t)] = 1
    low = (text or "").lower()
    out[N_MINED] = not set(WORD.findall(low)).isdisjoint(INSULTS)
    for k, p in enumerate(PATTERNS):
        out[N_MINED + 1 + k] = p.search(low) is not None
    out[QUIET] = not out.any()
    return out


class LabelModel:
    """Two-class generative model of the votes, fitted by expectation maximisation.

    ``fires[c, j]`` is how often voter j fires on class c (its accuracy on
    either class); a voter that abstains says nothing.  Voters that still agree
    once the class is known are correlated: each vote then counts with weight
    1 / (1 + sum of its correlations), so repeated evidence is not counted as
    new.  The last voter is the one that votes "clean".  The share of toxic
    texts, ``prior``, is given, not learned.
    """

    def __init__(self, n: int, prior: float = 0.5):
        self.prior = prior
        self.start = np.vstack([np.full(n, 0.01), np.full(n, 0.3)])
        self.start[:, -1] = 0.95, 0.01  # few toxic texts escape every other voter
        self.fires = self.start.copy()
        self.weight = np.ones(n)

    def posterior(self, v: np.ndarray) -> np.ndarray:
        clean, toxic = self.fires
        z = v @ (self.weight * np.log(toxic / clean)) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def fit(self, v: np.ndarray, steps: int = 60) -> "LabelModel":
        for step in range(steps):
            p = self.posterior(v)
            for c, q in enumerate((1 - p, p)):
                self.fires[c] = (q @ v + 0.1 * self.start[c]) / (q.sum() + 0.1)
            self.fires = np.clip(self.fires, 1e-4, 1 - 1e-4)
            if step % 10 == 9:
                rest = v - np.outer(p, self.fires[1]) - np.outer(1 - p, self.fires[0])
                rest /= v.std(0) + 0.01  # agreement that the class explains is gone
                rho = np.minimum(np.abs(rest.T @ rest) / len(v), 1)
                np.fill_diagonal(rho, 0)
                rho[-1] = rho[:, -1] = 0  # "clean" is tied to the others by definition
                self.weight = 1 / (1 + np.where(rho > 0.1, rho, 0).sum(1))
        return self


@dataclass
class TermClassifier:
    """Logistic regression on the presence of terms."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0

    @classmethod
    def fit(cls, held: list[list[str]], target: np.ndarray, steps: int = 300,
            decay: float = 1e-4) -> "TermClassifier":
        names = sorted({t for ts in held for t in ts})
        at = {t: i for i, t in enumerate(names)}
        row = np.repeat(np.arange(len(held)), [len(ts) for ts in held])
        col = np.array([at[t] for ts in held for t in ts], dtype=np.int64)
        w, b = np.zeros(len(names)), -2.0
        share = np.maximum(np.bincount(col, minlength=len(names)), 1) / len(held)
        for _ in range(steps):
            z = b + np.bincount(row, w[col], minlength=len(held))
            g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - target) / len(held)
            w -= 0.5 * (np.bincount(col, g[row], minlength=len(names)) / share + decay * w)
            b -= 2.0 * g.sum()
        return cls(dict(zip(names, w.tolist())), float(b))

    def scorer(self):
        """A function from texts to probabilities that remembers the words it has met."""
        known, weights, bias = {}, self.weights, self.bias

        def score(text: str | None) -> float:
            hits: set[str] = set()
            for w in set(WORD.findall((text or "").lower())):
                found = known.get(w)
                if found is None:
                    if len(known) > 500_000:
                        known.clear()
                    found = known[w] = tuple(t for t in word_terms(w) if t in weights)
                if found:
                    hits.update(found)
            z = bias + sum(weights[t] for t in sorted(hits))
            return 1 / (1 + float(np.exp(-min(max(z, -30), 30))))

        return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 per_class: int = 3000, min_texts: int = 12,
                 max_terms: int = 3000) -> TermClassifier:
    """Learns voters, label model and classifier from a bounded labelled sample.

    At most ``per_class`` documents of each class are looked at; near copies
    count once.  A term becomes part of a voter if at least ``min_texts``
    sampled toxic texts hold it and 30 times the share of clean ones; the
    ``max_terms`` most frequent are kept.  With no labelled toxic text the
    built-in insults alone are scored.
    """
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"copy": [copy_key(t) for t in b["text"]], "label": b["label"],
                                "text": b["text"], "terms": [sorted(text_terms(t)) for t in b["text"]]})

    sample = (labelled_documents(docs, labels, label, per_class)
              .mapInPandas(terms, "copy long, label int, text string, terms array<string>")
              .groupBy("copy", "label").agg(F.min_by(F.struct("text", "terms"), "text").alias("x"))
              .select("label", "x.*").persist())
    try:
        n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        ratio = 30 * n.get(1, 0) / max(n.get(0, 0), 1)
        mined = [r["term"] for r in (
            sample.select("label", F.explode("terms").alias("term")).groupBy("term")
            .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
            .where((F.col("toxic") >= min_texts)
                   & (F.col("toxic") >= ratio * (F.col("n") - F.col("toxic"))))
            .orderBy(F.desc("toxic"), "term").limit(max_terms).collect())]
        keep = set(mined) | set(INSULTS)

        def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lexicon = set(mined)
            for b in batches:
                held = [sorted(keep.intersection(t)) for t in b["terms"]]
                yield pd.DataFrame({
                    "held": held,
                    "votes": [votes(t, lexicon.intersection(h)).tolist()
                              for t, h in zip(b["text"], held)]})

        rows = sample.mapInPandas(vote, "held array<string>, votes array<double>").collect()
    finally:
        sample.unpersist()
    fallback = TermClassifier({t: 6.0 for t in INSULTS})
    if not rows or not n.get(1):
        return fallback
    rows.sort(key=lambda r: (r["held"], r["votes"]))  # the same sums on every run
    v = np.array([r["votes"] for r in rows])
    if not v.any():
        return fallback
    model = LabelModel(N_VOTERS, min(n[1] / sum(n.values()), 0.9)).fit(v)
    return TermClassifier.fit([r["held"] for r in rows], model.posterior(v))


def score_toxicity(docs: DataFrame, model: TermClassifier, score: str = "score") -> DataFrame:
    """Adds ``score``, the probability that the whole text is toxic.

    Null and empty texts hold no term and score low.  All other columns are
    kept; a column that already has the name ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in parts:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return docs.drop(score).withColumn(score, scored("text"))
