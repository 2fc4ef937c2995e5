"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its hashed terms: every lower-cased word and the
word's beginnings, so inflected forms share evidence.  Besides a weight per
term the machine learns a short vector per term; the dot products of these
vectors weigh every pair of terms that occur together, such as an insult and
the mention of a group, which a purely additive model cannot express.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.llm.sampling import base_rate, class_weights, labelled_sample
from caregrid.session import run_folder, ship_package
from caregrid.sources.tables import write_table

WORD = re.compile(r"[^\W_]+")
HASH_BITS = 22
PREFIXES = (4, 5, 6, 7, 8)
MEMO_WORDS = 200_000


def word_terms(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings."""
    mask = (1 << HASH_BITS) - 1
    found = [crc32(word.encode()) & mask]
    found += [crc32(f"{word[:n]}*".encode()) & mask for n in PREFIXES if len(word) > n]
    return found


def text_terms(text: str | None) -> np.ndarray:
    """Distinct hashed terms of a text, ascending; none for a null text."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((t for w in words for t in word_terms(w)), dtype=np.int32))


def candidate_terms(sample: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` buckets whose document frequency differs most between the labels, and the ``size`` most frequent.

    ``sample`` has ``terms`` and ``label``.  Buckets seen in fewer than three
    documents are left out, and from the first list those with a difference
    that chance explains.
    """
    n, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if ones in (0, n):
        return np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int32)
    seen = (sample.select(F.explode("terms").alias("term"), "label").groupBy("term")
            .agg(F.count("*").alias("n"), F.sum("label").alias("ones")).where(F.col("n") >= 3))
    rate = (F.col("n") + 1) / (n + 2)
    z = (F.abs(F.col("ones") / ones - (F.col("n") - F.col("ones")) / (n - ones))
         / F.sqrt(rate * (1 - rate) * (1 / ones + 1 / (n - ones))))
    seen = seen.select("term", "n", z.alias("z")).persist()
    best = seen.where(F.col("z") > 2).orderBy(F.desc("z"), "term").limit(size)
    found = [np.sort(np.array([r.term for r in terms.select("term").collect()], dtype=np.int32))
             for terms in (best, seen.orderBy(F.desc("n"), "term").limit(size))]
    seen.unpersist()
    return found[0], found[1]


def paired_terms(flat: np.ndarray, doc: np.ndarray, labels: np.ndarray, size: int, block: int = 512) -> np.ndarray:
    """Which of ``size`` terms tell the label together with another one.

    ``flat`` lists the terms of all documents, ``doc`` the document of each.  A
    pair tells if the label goes with the product of both terms' deviations from
    their means, which is zero for terms that tell only by themselves, further
    than chance would take any of the pairs (Bernstein's bound).  Documents are
    spelled out for two blocks of terms at a time.
    """
    n, ones = len(labels), int(labels.sum())
    share, place = ones / max(n, 1), np.empty(len(labels), dtype=np.int32)
    place[np.argsort(labels, kind="stable")] = np.arange(n)
    order = np.argsort(flat, kind="stable")
    flat, at = flat[order], place[doc[order]]

    def spelled_out(first: int) -> np.ndarray:
        lo, hi = np.searchsorted(flat, (first, first + block))
        has = np.zeros((n, min(block, size - first)), dtype=np.float32)
        has[at[lo:hi], flat[lo:hi] - first] = 1
        return has

    seen, toxic = np.bincount(flat, minlength=size), np.bincount(flat[at >= n - ones], minlength=size)
    mean, pull = seen / max(n, 1), toxic - share * seen
    a, b = 1 - 2 * mean, mean ** 2
    least, telling = np.log(100 * max(size, 1) ** 2), np.zeros(size, dtype=bool)
    for i in range(0, size, block):
        left, x = slice(i, i + block), spelled_out(i)
        for j in range(i, size, block):
            right, y = slice(j, j + block), x if i == j else spelled_out(j)
            clean, both = x[:n - ones].T @ y[:n - ones], x[n - ones:].T @ y[n - ones:]
            moved = np.abs((1 - share) * both - share * clean - np.outer(pull[left], mean[right]) - np.outer(mean[left], pull[right]))
            spread = share * (1 - share) * (np.outer(a[left], a[right]) * (clean + both) + np.outer(a[left] * seen[left], b[right])
                                            + np.outer(b[left], a[right] * seen[right]) + n * np.outer(b[left], b[right]))
            tells = moved ** 2 > 2 * least * (spread + moved / 3) + 1e-3
            telling[left] |= tells.any(1)
            telling[right] |= tells.any(0)
    return np.flatnonzero(telling)


@dataclass
class FactorizationMachine:
    """Second-order factorization machine over sets of term buckets."""

    slots: dict[int, int]
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, flat: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` documents; ``flat`` holds term slots, ``doc`` their documents."""
        linear = np.bincount(doc, self.weights[flat], n)
        pairs = np.zeros(n)
        for v in self.factors.T:
            pairs += np.bincount(doc, v[flat], n) ** 2 - np.bincount(doc, v[flat] ** 2, n)
        return self.bias + linear + pairs / 2

    def scores(self, texts) -> np.ndarray:
        """Probability of label 1 for each text; a null text counts as empty."""
        memo: dict[str, tuple[int, ...]] = {}
        flat, sizes = [], []
        for text in texts:
            active: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                hit = memo.get(word)
                if hit is None:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    hit = memo[word] = tuple(s for t in word_terms(word) if (s := self.slots.get(t)) is not None)
                if hit:
                    active.update(hit)
            flat += sorted(active)
            sizes.append(len(active))
        doc = np.repeat(np.arange(len(sizes)), sizes)
        return sigmoid(self.margins(np.array(flat, dtype=np.int64), doc, len(sizes)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_machine(kept: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, rate: float, rank: int = 6,
                  epochs: int = 40, step: float = 0.1, shrink: float = 2e-4, seed: int = 7) -> FactorizationMachine:
    """Fit by mini-batch AdaGrad on the logistic loss.

    ``kept`` lists the term buckets in use, ``rows`` each document's places in
    it.  ``rate`` is the natural share of label 1, to which the sample is
    weighted; without any terms every text gets that score.
    """
    prior = float(np.log(rate / (1 - rate)))
    rng = np.random.default_rng(seed)
    machine = FactorizationMachine({int(t): i for i, t in enumerate(kept)}, prior, np.zeros(len(kept)),
                                   rng.normal(0, 0.02, (len(kept), rank)))
    if not len(kept):
        return machine
    cost = class_weights(labels, rate)
    g_bias, g_w, g_v = 1.0, np.ones(len(kept)), np.ones((len(kept), rank))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 128)):
            flat = np.concatenate([rows[i] for i in batch])
            doc = np.repeat(np.arange(len(batch)), [len(rows[i]) for i in batch])
            error = (sigmoid(machine.margins(flat, doc, len(batch))) - labels[batch]) * cost[batch] / len(batch)
            sums = np.stack([np.bincount(doc, v[flat], len(batch)) for v in machine.factors.T], axis=1)
            d_w = np.bincount(flat, error[doc], len(kept)) + shrink * machine.weights
            pull = error[doc, None] * (sums[doc] - machine.factors[flat])
            d_v = np.stack([np.bincount(flat, p, len(kept)) for p in pull.T], axis=1) + shrink * machine.factors
            d_b = error.sum()
            g_bias, g_w, g_v = g_bias + (30 * d_b) ** 2, g_w + (30 * d_w) ** 2, g_v + (30 * d_v) ** 2
            machine.bias -= step * 30 * d_b / np.sqrt(g_bias)
            machine.weights -= step * 30 * d_w / np.sqrt(g_w)
            machine.factors -= step * 30 * d_v / np.sqrt(g_v)
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = 10_000,
                 max_terms: int = 8_192) -> FactorizationMachine:
    """Learn from at most ``max_rows`` labelled documents of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; ``usable`` is the condition under
    which a label may be seen.  The machine uses the ``max_terms`` terms that
    tell most by themselves, and those of the ``max_terms`` most frequent ones
    that tell in pairs.  Only these candidates and the documents' places in
    their list reach the driver.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def terms_of(text: pd.Series) -> pd.Series:
        return text.map(text_terms, na_action=None)

    @F.pandas_udf("array<int>")
    def places(terms: pd.Series) -> pd.Series:
        spans = terms.map(lambda t: (np.searchsorted(candidates, t), np.searchsorted(candidates, t, "right")))
        return spans.map(lambda at: at[0][at[1] > at[0]])

    sample = labelled_sample(docs, labels, "toxic", max_rows, usable)
    sample = write_table(sample.select("doc_id", "label", terms_of("text").alias("terms")),
                         run_folder(docs.sparkSession, "toxicity"))
    single, frequent = candidate_terms(sample, max_terms)
    candidates = np.union1d(single, frequent)
    found = sample.orderBy("doc_id").select(places("terms").alias("places"), "label").toArrow()
    truth = found["label"].to_numpy().astype(np.int64)
    listed = found["places"].combine_chunks()
    # One flat array for all documents; lists of their own would take many times the memory.
    flat, doc = listed.flatten().to_numpy(), np.repeat(np.arange(len(listed), dtype=np.int32), listed.value_lengths().to_numpy())
    del found, listed
    is_frequent, used = np.isin(candidates, frequent), np.isin(candidates, single)
    rank, kept = (np.cumsum(is_frequent) - 1).astype(np.int32), is_frequent[flat]
    used[np.flatnonzero(is_frequent)[paired_terms(rank[flat[kept]], doc[kept], truth, len(frequent))]] = True
    rank, kept = (np.cumsum(used) - 1).astype(np.int32), used[flat]
    flat, ends = rank[flat[kept]], np.cumsum(np.bincount(doc[kept], minlength=len(truth)))
    return train_machine(candidates[used], np.split(flat, ends[:-1]), truth, base_rate(labels, "toxic", usable))


def toxicity_score(spark, machine: FactorizationMachine, text: Column) -> Column:
    """Score between 0 and 1 of a text column, computed over the whole text.

    Null and empty texts get the score of a document without known terms.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score(text)
