"""Document quality by attention-based multiple-instance learning.

Labels exist for whole documents only, while junk often fills just a part of
one.  A document is therefore a bag of passages.  Every passage is encoded by
measures of its writing, a small network learns from the document labels how
much attention each passage deserves (a gated attention), and the score is
read off the attention-weighted passage representation.

The network is fitted on the Spark driver from the encoded passages of at most
``sample_rows`` labelled documents, taken in hash order.  Scores cover every
document and its whole text, in tasks that hold one batch of texts at a time.

A null text counts as empty, and an empty text is one passage without words.
With no labelled rows of both kinds to learn from, every score is the mean label
(0.5 without any label).
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
SAMPLE_ROWS = 6_000


def encode(text: str | None) -> np.ndarray:
    """One row of writing measures for each passage of ``text``."""
    words = (text or "").split()
    seen: set[tuple[str, str]] = set()
    rows = []
    for start in range(0, max(1, len(words)), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        n = max(1, len(part))
        line = "".join(part)
        chars = max(1, len(line))
        letters = sum(map(str.isalpha, line))
        pairs = set(zip(part, part[1:]))
        rows.append(
            (
                letters / chars,
                sum(map(str.isupper, line)) / max(1, letters),
                sum(map(str.isdigit, line)) / chars,
                (line.count(".") + line.count(",")) / n,
                line.count("|") / n,
                line.count("!") / n,
                len(set(part)) / n,
                sum(map(eq, part, part[1:])) / n,
                len(pairs & seen) / n,
                min(chars / n, 30) / 10,
                n / PASSAGE_WORDS,
            )
        )
        seen |= pairs
    return np.array(rows, dtype=np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Gated attention over passages, fitted by gradient descent."""

    def __init__(self, hidden: int = 16, attention: int = 8, steps: int = 400, rate: float = 0.02, decay: float = 1e-4):
        self.hidden, self.attention, self.steps, self.rate, self.decay = hidden, attention, steps, rate, decay
        self.constant: float | None = 0.5

    def _forward(self, x: np.ndarray, starts: np.ndarray, bag: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.weights
        h = np.tanh(x @ p["encode"] + p["encode_bias"])
        t, s = np.tanh(h @ p["content"]), _sigmoid(h @ p["gate"])
        energy = (t * s) @ p["attend"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        share /= np.add.reduceat(share, starts)[bag]
        z = np.add.reduceat(share[:, None] * h, starts)
        return h, t, s, share, z, _sigmoid(z @ p["out"] + p["out_bias"][0])

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> AttentionModel:
        y = np.asarray(labels, dtype=np.float64)
        if len(np.unique(y)) < 2:
            self.constant = float(y.mean()) if len(y) else 0.5
            return self
        self.constant = None
        x = np.concatenate(bags)
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        x = (x - self.mean) / self.scale
        sizes = np.array([len(b) for b in bags])
        starts, bag = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        rng = np.random.default_rng(0)
        shapes = {
            "encode": (x.shape[1], self.hidden), "encode_bias": (self.hidden,), "content": (self.hidden, self.attention),
            "gate": (self.hidden, self.attention), "attend": (self.attention,), "out": (self.hidden,), "out_bias": (1,),
        }
        self.weights = p = {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()}
        first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
        for step in range(1, self.steps + 1):
            h, t, s, share, z, score = self._forward(x, starts, bag)
            d_out = (score - y) / len(y)
            d_z = (d_out[:, None] * p["out"])[bag]
            d_share = (h * d_z).sum(1)
            d_energy = share * (d_share - np.add.reduceat(share * d_share, starts)[bag])
            d_t = d_energy[:, None] * p["attend"] * s * (1 - t * t)
            d_s = d_energy[:, None] * p["attend"] * t * s * (1 - s)
            d_h = (share[:, None] * d_z + d_t @ p["content"].T + d_s @ p["gate"].T) * (1 - h * h)
            gradient = {
                "encode": x.T @ d_h, "encode_bias": d_h.sum(0), "content": h.T @ d_t, "gate": h.T @ d_s,
                "attend": (t * s).T @ d_energy, "out": z.T @ d_out, "out_bias": d_out.sum(keepdims=True),
            }
            for k, g in gradient.items():  # Adam
                g = g + self.decay * p[k]
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                p[k] -= self.rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        if self.constant is not None or not bags:
            return np.full(len(bags), self.constant)
        sizes = np.array([len(b) for b in bags])
        x = (np.concatenate(bags) - self.mean) / self.scale
        return self._forward(x, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes))[-1]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> AttentionModel:
    """Fit the network on at most ``sample_rows`` rows of ``labels``."""
    sample = (
        labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label"))
        .dropna()
        .dropDuplicates(["labelled"])
        .orderBy(F.xxhash64("labelled"), "labelled")
        .limit(sample_rows)
    )

    @F.pandas_udf("array<array<double>>")
    def passages(text: pd.Series) -> pd.Series:
        return text.map(lambda x: encode(x).tolist())

    rows = (
        docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "labelled")  # bounded by sample_rows
        .select("labelled", "label", passages("text").alias("passages"))
        .orderBy("labelled", "label")
        .collect()
    )
    bags = [np.array(r.passages) for r in rows]
    return AttentionModel().fit(bags, np.array([r.label for r in rows]))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """The score of a text, between 0 and 1; higher is better."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([encode(x) for x in texts]), dtype="float64")

    return score(text)
