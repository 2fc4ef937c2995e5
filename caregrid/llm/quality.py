"""Document quality by attention over passages.

Only whole documents are labelled, while quality is a matter of passages.  A
document is therefore a bag of passages: each is encoded, a gated attention
network learns from the document labels how much it counts, and the weighted
mean of the encodings is scored (attention-based multiple-instance learning).
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.sampling import base_rate, class_weights, labelled_sample
from caregrid.session import ship_package

PASSAGE_WORDS = 48
SHAPES = 256
FEATURES = SHAPES + 5
BLOCK_PASSAGES = 1024


def _byte_kinds() -> np.ndarray:
    """Lower-case, upper-case, digit and non-ASCII bytes count as one kind each, any other byte as its own."""
    kinds = np.arange(256, dtype=np.uint32) + 8
    for kind, (low, high) in enumerate(((97, 122), (65, 90), (48, 57), (128, 255)), 1):
        kinds[low:high + 1] = kind
    return kinds


KINDS = _byte_kinds()


def passages(text: str | None):
    """Feature blocks of a text's passages, each at most ``BLOCK_PASSAGES`` rows.

    A passage is a run of words.  Its features are the shares of hashed shapes
    (three successive byte kinds) and how long, repeated and already seen its
    words are.  An empty text is one passage.
    """
    words = (text or "").encode("utf-8", "replace").split(b" ")
    seen: set[int] = set()
    size = PASSAGE_WORDS * BLOCK_PASSAGES
    for at in range(0, len(words), size):
        part = words[at:at + size]
        starts = np.arange(0, len(part), PASSAGE_WORDS)
        n, counts = len(starts), np.diff(np.r_[starts, len(part)])
        lengths = np.fromiter(map(len, part), np.int64, len(part)) + 1
        n_bytes = np.add.reduceat(lengths, starts)
        kinds = KINDS[np.frombuffer(b" ".join(part) + b"   ", dtype=np.uint8)]
        shape = (kinds[:-2] * 961 + kinds[1:-1] * 31 + kinds[2:]) * np.uint32(2654435761) >> np.uint32(24)
        cell = np.repeat(np.arange(n) * SHAPES, n_bytes) + shape
        x = np.zeros((n, FEATURES), dtype=np.float32)
        x[:, :SHAPES] = np.sqrt(np.bincount(cell, minlength=n * SHAPES).reshape(n, SHAPES) / n_bytes[:, None])
        codes = list(map(hash, part))
        fresh = np.fromiter((c not in seen and not seen.add(c) for c in codes), np.int64, len(part))
        again = np.fromiter(map(eq, codes, [None, *codes]), np.int64, len(part))
        x[:, SHAPES] = np.log1p(n_bytes / counts)
        for i, flag in enumerate((again, fresh, lengths > 20), SHAPES + 1):
            x[:, i] = np.add.reduceat(flag, starts, dtype=np.int64) / counts
        x[:, SHAPES + 4] = np.log1p(counts) / 4
        yield x


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score."""

    mean: np.ndarray
    scale: np.ndarray
    p: dict[str, np.ndarray]

    def encode(self, x: np.ndarray) -> tuple:
        """Encodings of passages, the two halves of the gate and the attention energies."""
        h = np.tanh(((x - self.mean) / self.scale) @ self.p["encode"] + self.p["shift"])
        view, gate = np.tanh(h @ self.p["view"]), sigmoid(h @ self.p["gate"])
        return h, view, gate, (view * gate) @ self.p["attend"]

    def score(self, text: str | None) -> float:
        """Probability of label 1; a long text is read in blocks with a running softmax."""
        top, weight, pooled = -np.inf, 0.0, 0.0
        for x in passages(text):
            h, _, _, energy = self.encode(x)
            high = max(top, float(energy.max()))
            a, keep = np.exp(energy - high), np.exp(top - high)
            weight, pooled, top = weight * keep + a.sum(), pooled * keep + a @ h, high
        return float(sigmoid(pooled / weight @ self.p["score"] + self.p["bias"][0]))


def train_attention(bags: list[np.ndarray], labels: np.ndarray, rate: float, width: int = 24, epochs: int = 25,
                    step: float = 0.004, seed: int = 11) -> AttentionModel:
    """Fit by Adam on the logistic loss of whole documents.

    ``bags`` holds the passage features of each document, ``rate`` the natural
    share of label 1, to which the sample is weighted.
    """
    rng = np.random.default_rng(seed)
    every = np.concatenate([*bags, np.zeros((1, FEATURES), np.float32)])
    init = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    p = {"encode": init(FEATURES, width), "shift": np.zeros(width, np.float32), "view": init(width, width),
         "gate": init(width, width), "attend": init(width), "score": np.zeros(width, np.float32),
         "bias": np.array([np.log(rate / (1 - rate))], np.float32)}
    model = AttentionModel(every.mean(0), every.std(0) + 0.02, p)
    if len(set(labels.tolist())) < 2:
        return model
    cost = class_weights(labels, rate)
    m, v, t = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 64)):
            x = np.concatenate([bags[i] for i in batch])
            sizes = np.array([len(bags[i]) for i in batch])
            starts, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(batch)), sizes)
            h, view, gate, energy = model.encode(x)
            a = np.exp(energy - np.maximum.reduceat(energy, starts)[doc])
            a /= np.add.reduceat(a, starts)[doc]
            pooled = np.add.reduceat(a[:, None] * h, starts)
            error = (sigmoid(pooled @ p["score"] + p["bias"][0]) - labels[batch]) * cost[batch] / len(batch)
            d_pooled = error[:, None] * p["score"]
            pull = (d_pooled[doc] * h).sum(1)
            d_energy = a * (pull - np.add.reduceat(a * pull, starts)[doc])
            d_mix = d_energy[:, None] * p["attend"]
            d_view, d_gate = d_mix * gate * (1 - view ** 2), d_mix * view * gate * (1 - gate)
            d_h = (a[:, None] * d_pooled[doc] + d_view @ p["view"].T + d_gate @ p["gate"].T) * (1 - h ** 2)
            grads = {"encode": ((x - model.mean) / model.scale).T @ d_h, "shift": d_h.sum(0), "view": h.T @ d_view,
                     "gate": h.T @ d_gate, "attend": (view * gate).T @ d_energy, "score": pooled.T @ error,
                     "bias": np.array([error.sum()])}
            t += 1
            for k, g in grads.items():
                g = g + 1e-4 * p[k] * (k != "bias")
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g ** 2
                p[k] -= (step * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.999 ** t)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 4_000,
                max_passages: int = 16) -> AttentionModel:
    """Learn from at most ``max_rows`` labelled documents of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``; ``usable`` is the condition under
    which a label may be seen.  Of a long training text ``max_passages``
    passages spread over its whole length are used; scores read all of them.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def bag(text: pd.Series) -> pd.Series:
        def spread(t):
            x = np.concatenate(list(passages(t)))
            return x[np.unique(np.linspace(0, len(x) - 1, max_passages).astype(int))].astype(np.float16).tobytes()
        return text.map(spread, na_action=None)

    sample = labelled_sample(docs, labels, "quality", max_rows, usable)
    found = sample.orderBy("doc_id").select(bag("text").alias("bag"), "label").toPandas()
    bags = [np.frombuffer(b, dtype=np.float16).reshape(-1, FEATURES).astype(np.float32) for b in found["bag"]]
    return train_attention(bags, found["label"].to_numpy(dtype=np.int64), base_rate(labels, "quality", usable))


def quality_score(spark, model: AttentionModel, text: Column) -> Column:
    """Score between 0 and 1 of a text column, computed over the whole text; null counts as empty."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)
