"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that keeps one smallest period for at least three
rounds, such as a menu pasted again and again or a generator caught in a loop.
It is found by block convolution.  For every range of periods ``[p, 2p)`` the
text is cut into blocks of about half that length.  The sum of squared
differences between a block and each place of the windows after it comes from
one exact convolution, and is zero just where the block occurs again.  Blocks
in a row that recur at the same distance are the core of a run, which is then
extended word by word to both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.session import ship_package

WORD = re.compile("[^\x20\x09-\x0D]+")
LEAST_WORDS, LEAST_ROUNDS = 24, 3

# Primes 1 more than a multiple of 2**20, so that transforms of up to 2**20 places exist modulo each.
# Below 2**25, sums of 32 products of centred residues are exact in double precision.
PRIMES = (28311553, 26214401, 23068673, 13631489)
RADIX = 32
SMALLEST_BLOCK, LARGEST_BLOCK = 4, 1 << 19
PLACES_AT_ONCE = 1 << 15
WORDS_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 256


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between ``-prime / 2`` and ``prime / 2``, as whole numbers in double precision."""
    return x - np.rint(x / prime) * prime


@lru_cache(maxsize=256)
def powers(prime: int, size: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """Matrix of ``root ** (row * column)`` for a primitive ``size``-th root of unity."""
    base = next(r for g in range(2, 100) if pow(r := pow(g, (prime - 1) // size, prime), size // 2, prime) == prime - 1)
    base = pow(base, -1, prime) if inverse else base
    steps = np.ones(size, dtype=np.int64)
    done = 1
    while done < size:
        steps[done:2 * done] = steps[:done] * pow(base, done, prime) % prime
        done *= 2
    return centred(steps[np.outer(np.arange(rows), np.arange(columns)) % size].astype(float), prime)


def transform(x: np.ndarray, prime: int, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of the last axis, a power of two long; the inverse is not scaled."""
    size = x.shape[-1]
    if size <= RADIX:
        return centred(x @ powers(prime, size, size, size, inverse), prime)
    rest = size // RADIX
    x = centred(powers(prime, RADIX, RADIX, RADIX, inverse) @ x.reshape(*x.shape[:-1], RADIX, rest), prime)
    x = transform(centred(x * powers(prime, size, RADIX, rest, inverse), prime), prime, inverse)
    return x.swapaxes(-1, -2).reshape(*x.shape[:-2], size)


def recurrences(x: np.ndarray, block: int, ahead: range) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``x`` occur again: block numbers and distances, ordered by both.

    Looks at the distances from ``ahead.start * block`` up to, not including,
    ``ahead.stop * block``.  Enough primes are used for their product to exceed
    every possible sum of squared differences.
    """
    blocks = -(-len(x) // block)
    padded = np.zeros((blocks + ahead.stop + 1) * block)
    padded[:len(x)] = x
    most, primes, reach = block * float(x.max()) ** 2, [], 1.0
    while reach <= most:
        primes.append(PRIMES[len(primes)])
        reach *= primes[-1]
    negative = -np.arange(2 * block) % (2 * block)
    odd = np.where(np.arange(2 * block) % 2, -1.0, 1.0)
    at_once = max(4, PLACES_AT_ONCE // (2 * block))
    found = []
    for first in range(0, blocks, at_once):
        n = min(at_once, blocks - first)
        part = padded[first * block:(first + n + ahead.stop + 1) * block]
        same = np.ones((len(ahead), n, block), dtype=bool)
        for prime in primes:
            spectra = np.zeros((len(part) // block, 2 * block))
            spectra[:, :block] = centred(part, prime).reshape(-1, block)
            spectra = transform(spectra, prime)
            squares = np.concatenate([[0], np.cumsum(part.astype(np.int64) ** 2 % prime)])
            square_sums = (squares[block:] - squares[:-block]).astype(float)
            own = square_sums[:n * block:block, None]
            scaled = centred(spectra[:n, negative] * float(pow(2 * block, -1, prime)), prime)
            for i, offset in enumerate(ahead):
                window = centred(spectra[offset:offset + n] + odd * spectra[offset + 1:offset + 1 + n], prime)
                products = transform(centred(scaled * window, prime), prime, inverse=True)[:, :block]
                there = square_sums[offset * block:(offset + n) * block].reshape(n, block)
                same[i] &= centred(centred(own + there, prime) - 2 * products, prime) == 0
        i, j, shift = np.nonzero(same)
        found.append((j + first, (i + ahead.start) * block + shift))
    at, distance = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((at, distance))
    return at[order], distance[order]


def match_length(x: np.ndarray, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each pair of places on, going by ``step``."""
    length, going, width = np.zeros(len(left), dtype=np.int64), np.arange(len(left)), 8
    while len(going):
        ahead = step * (length[going, None] + np.arange(width))
        a, b = left[going, None] + ahead, right[going, None] + ahead
        same = (a >= 0) & (b < len(x)) & (x.take(a, mode="clip") == x.take(b, mode="clip"))
        agreed = np.where(same.all(1), width, same.argmin(1))
        length[going] += agreed
        going, width = going[agreed == width], 2 * width
    return length


def runs_of(x: np.ndarray, sizes: list[int]) -> np.ndarray:
    """All runs of a word sequence as rows of start, length and smallest period.

    ``x`` holds texts of the given sizes, the longest first, as positive
    numbers with a zero between two texts.  Long periods are looked for only
    in texts with room for them, so two zeros are never a period apart.
    """
    ends = np.cumsum(np.array(sizes) + 1) - 1
    runs, low, block = np.empty((0, 3), dtype=np.int64), 1, SMALLEST_BLOCK
    while LEAST_ROUNDS * low <= sizes[0]:
        # The smallest blocks serve all periods below four times their length.
        stop = 4 * block if low == 1 else 2 * low
        roomy = x[:ends[sum(n >= LEAST_ROUNDS * low for n in sizes) - 1]]
        at, distance = recurrences(roomy, block, range(low // block, stop // block))
        while low < stop:
            wanted = (distance >= low) & (distance < 2 * low)
            roomy = x[:ends[max(1, sum(n >= LEAST_ROUNDS * low for n in sizes)) - 1]]
            runs = np.concatenate([runs, extended(roomy, at[wanted], distance[wanted], block, runs)])
            low *= 2
        block = min(low // 2, LARGEST_BLOCK)
    return runs


def extended(x: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int, known: np.ndarray) -> np.ndarray:
    """Runs around blocks ``at`` that recur at a distance, for distances that differ by less than double.

    ``known`` lists the runs of smaller periods.
    """
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(distance) != 0)
    first = np.flatnonzero(new)
    chain = np.diff(np.append(first, len(at)))
    start, period = at[first] * block, distance[first]
    stop = start + chain * block
    # A run repeats this many words one period later, which hold at least so many whole blocks.
    repeated = np.maximum(LEAST_WORDS - period, (LEAST_ROUNDS - 1) * period)
    likely = (chain >= np.maximum(1, (repeated + 1) // block - 1)) & (stop <= len(x))
    if len(known):
        # Within a known run only multiples of its period recur for so long.
        known = known[np.argsort(known[:, 0])]
        reach = np.maximum.accumulate(known[:, 0] + known[:, 1])
        before = np.searchsorted(known[:, 0], start, "right") - 1
        likely &= (before < 0) | (reach[before] < stop + period)
    start, stop, period = start[likely], stop[likely], period[likely]
    start = start - match_length(x, start - 1, start - 1 + period, -1)
    stop = stop + match_length(x, stop, stop + period, 1)
    length = stop + period - start
    return np.stack([start, length, period], axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * period)]


def find_runs(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each word list as ``(start, length, period)``, by start and period.

    Texts are taken together in groups of about ``WORDS_AT_ONCE`` words and of
    like length.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, words in enumerate(texts) if len(words) >= LEAST_WORDS), key=lambda i: len(texts[i]))
    while order:
        group, size = [], 0
        while order and (not group or size + len(texts[order[-1]]) <= WORDS_AT_ONCE):
            group.append(order.pop())
            size += len(texts[group[-1]]) + 1
        parts, starts, at = [], [], 0
        for i in group:
            numbers: dict[str, int] = {}
            parts += [np.array([numbers.setdefault(w, len(numbers) + 1) for w in texts[i]]), np.zeros(1, dtype=np.int64)]
            starts.append(at)
            at += len(texts[i]) + 1
        for start, length, period in runs_of(np.concatenate(parts[:-1]), [len(texts[i]) for i in group]).tolist():
            of = int(np.searchsorted(starts, start, "right")) - 1
            found[group[of]].append((start - starts[of], length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by blanks, without those that repeat the first round of a run."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return " ".join(w for w, k in zip(words, keep.tolist()) if k)


def repeated_runs(spark: SparkSession, text: Column) -> Column:
    """Runs of a text column and the text without their repeats.

    A struct of ``runs``, an array of ``(start, length, period)`` in words from
    0, ordered by start and period, and ``text``, the words joined by single
    blanks without those that only repeat the first round of a run.  Runs have
    ``LEAST_WORDS`` words and ``LEAST_ROUNDS`` periods at least and cannot be
    extended; runs may overlap.  Null, empty and blank texts have no runs and
    an empty text.  Every row is treated by itself, in full length.
    """
    ship_package(spark)

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                words = [WORD.findall(t or "") for t in batch[first:first + TEXTS_AT_ONCE]]
                for own, runs in zip(words, find_runs(words)):
                    spans.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    kept.append(collapsed(own, runs))
            yield pd.DataFrame({"runs": spans, "text": kept})

    # A deterministic function would be evaluated again for every use of its fields.
    return find.asNondeterministic()(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most rounds, and digests for comparing two versions.

    ``exponent_milli`` is a thousand times length by period, rounded down; of
    runs with equally many rounds the first counts, then the one of smaller
    period.  ``runs_sha256`` covers a line ``start,length,period`` for each
    run, ``collapsed_sha256`` the text without repeats.
    """
    found = docs.select("doc_id", repeated_runs(docs.sparkSession, F.col("text")).alias("found"))
    runs = F.col("found.runs")
    longer = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    most = F.reduce(runs, F.get(runs, F.lit(0)), lambda a, b: F.when(longer(b, a) > 0, b).otherwise(a))
    lines = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), most.alias("most"),
                         F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
                         F.sha2(F.col("found.text"), 256).alias("collapsed_sha256"))
    return found.select("doc_id", "n_runs", "most.start", "most.length", "most.period",
                        F.expr("most.length * 1000 div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
