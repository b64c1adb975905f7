"""Toxicity by a classifier that does not react to who is mentioned.

The score is a logistic regression over the words and word beginnings of the
whole text.  Labelled texts that name a group of people are paired with a
counterfactual in which every such term is swapped for another of its kind,
and the fit penalises any change of score within a pair.  A term that merely
occurs often in toxic rows thus gains no weight, and neutral mentions of a
group are not flagged.

The model is fitted on the Spark driver from at most ``sample_rows`` labelled rows,
taken in hash order, and ``vocabulary`` terms chosen among them.  Scores cover
every document.  A null text counts as empty and scores like a text without
any known term.  Without labels of both kinds every score is the mean label
(0.5 without any label).
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 12_000
VOCABULARY = 4_096

# Terms for groups of people; a swap picks another term of the same line.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist atheist",
    "christians muslims jews hindus buddhists atheists",
    "black white asian latino african european arab",
    "gay straight lesbian bisexual transgender heterosexual",
    "man woman", "men women", "male female", "boy girl",
    "immigrant native refugee", "immigrants natives refugees",
    "christ muslim jude", "christen muslime juden", "mann frau", "männer frauen",
    "chrétien musulman juif", "chrétiens musulmans juifs", "homme femme", "hommes femmes",
    "cristiano musulmán judío", "cristianos musulmanes judíos", "hombre mujer", "hombres mujeres",
)

_WORD = re.compile(r"\w+")
_SWAPS = {
    term: line[(i + 1) % len(line)]
    for line in reversed([terms.split() for terms in IDENTITY_TERMS])
    for i, term in enumerate(line)
}


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swapped(found: set[str]) -> set[str]:
    """``found`` with every identity term replaced by another of its kind."""
    return {_SWAPS.get(w, w) for w in found}


def terms_of(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 8 letters, marked ``*``."""
    return [word, *(word[:n] + "*" for n in range(4, min(len(word), 8) + 1))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ToxicityModel:
    """Weights of terms that occur in a text, whatever their number."""

    def __init__(self, weights: dict[str, float] | None = None, bias: float = 0.0):
        self.weights, self.bias = weights or {}, bias

    def score(self, texts: pd.Series) -> np.ndarray:
        known = self.weights

        @lru_cache(maxsize=200_000)
        def matches(word: str) -> tuple[str, ...]:
            return tuple(t for t in terms_of(word) if t in known)

        logits = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            found: set[str] = set()
            for word in words(text):
                found.update(matches(word))
            logits[i] += sum(known[t] for t in sorted(found))
        return _sigmoid(logits)


def fit_terms(
    vocabulary: list[str],
    rows: list[tuple[list[str], list[str], float]],
    fairness: float = 5.0,
    decay: float = 2e-4,
    steps: int = 400,
    rate: float = 0.05,
) -> ToxicityModel:
    """Fit on rows of (terms, terms after the swap, label)."""
    y = np.array([r[2] for r in rows], dtype=np.float64)
    if len(np.unique(y)) < 2:
        mean = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 0.5
        return ToxicityModel(bias=float(np.log(mean / (1 - mean))))
    place = {t: i for i, t in enumerate(vocabulary)}

    def matrix(lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[place[t] for t in x if t in place] for x in lists]
        return np.repeat(np.arange(len(ids)), [len(x) for x in ids]), np.array([i for x in ids for i in x], dtype=int)

    row, col = matrix([r[0] for r in rows])
    row2, col2 = matrix([r[1] for r in rows])
    paired = max(1, sum(set(r[0]) != set(r[1]) for r in rows))
    n, k = len(rows), len(vocabulary)
    p = np.zeros(k + 1)
    p[k] = np.log(y.mean() / (1 - y.mean()))
    first, second = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        plain = np.bincount(row, p[col], n)
        error = (_sigmoid(plain + p[k]) - y) / n
        change = 2 * fairness * (plain - np.bincount(row2, p[col2], n)) / paired
        g = np.bincount(col, (error + change)[row], k) - np.bincount(col2, change[row2], k) + decay * p[:k]
        g = np.append(g, error.sum())
        first += 0.1 * (g - first)
        second += 0.001 * (g * g - second)
        p -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({t: float(p[i]) for t, i in place.items()}, float(p[k]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = SAMPLE_ROWS,
    vocabulary: int = VOCABULARY,
    fairness: float = 5.0,
) -> ToxicityModel:
    """Fit on at most ``sample_rows`` rows of ``labels``."""
    sample = (
        labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["labelled"])
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_rows)
    )

    @F.pandas_udf("array<string>")
    def terms(text: pd.Series) -> pd.Series:
        return text.map(lambda x: sorted({t for w in words(x) for t in terms_of(w)}))

    chosen = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "labelled"  # bounded by sample_rows
    )
    # How far a term's share of toxic rows lies from the mean, in deviations.
    mean = sample.agg(F.avg("label")).first()[0] or 0.0
    strength = F.abs(F.col("toxic") - F.col("rows") * mean) / F.sqrt(F.col("rows") + 1)
    best = (
        chosen.select("label", F.explode(terms("text")).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("toxic"))
        .where("rows >= 3")
        .orderBy(strength.desc(), "term")
        .limit(vocabulary)
        .select("term")
    )
    known = sorted({r.term for r in best.collect()} | set(_SWAPS))
    kept = frozenset(known)

    @F.pandas_udf("array<array<string>>")
    def pairs(text: pd.Series) -> pd.Series:
        def both(x: str | None) -> list[list[str]]:
            found = words(x)
            return [sorted({t for w in ws for t in terms_of(w)} & kept) for ws in (found, swapped(found))]

        return text.map(both)

    rows = chosen.select("labelled", "label", pairs("text").alias("pair")).orderBy("labelled", "label").collect()
    return fit_terms(known, [(r.pair[0], r.pair[1], r.label) for r in rows], fairness)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of a text, between 0 and 1; higher is more toxic."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return score(text)
