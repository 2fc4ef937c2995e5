"""Repeated runs against a plain search over all periods."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregrid.llm import repeated_runs
from caregrid.llm.repeated_runs import PRIMES, collapsed, find_runs, run_report, transform


def plain_runs(words):
    n, found = len(words), []
    for period in range(1, n // 3 + 1):
        at = 0
        while at < n - period:
            end = at
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            run = words[at:at + length]
            if end > at and length >= max(24, 3 * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((at, length, period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        while len(words) < rng.choice([10, 30, 100, 400]):
            kinds = rng.choice([1, 2, 3, 60])
            part = [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, rng.choice([3, 9, 40, 90])))]
            words += part * rng.choice([1, 1, 2, 3, 4, 9]) + part[:rng.randrange(len(part) + 1)]
        yield words


@pytest.mark.parametrize("words_at_once, places_at_once", [(1 << 16, 1 << 15), (200, 64)])
def test_runs_match_a_plain_search(monkeypatch, words_at_once, places_at_once):
    monkeypatch.setattr(repeated_runs, "WORDS_AT_ONCE", words_at_once)
    monkeypatch.setattr(repeated_runs, "PLACES_AT_ONCE", places_at_once)
    texts = [*looping_texts(1, 250), [], ["x"], *(["a"] * n for n in (23, 24, 25, 500)), *[list("abcdefgh") * 3] * 5,
             list("abcdefgh" * 3)[:-1], list("abcdefghi") * 3]
    found = find_runs(texts)
    assert found == [plain_runs(t) for t in texts]
    assert sum(map(len, found)) > 100


def test_blocks_at_their_largest_serve_longer_periods(monkeypatch):
    monkeypatch.setattr(repeated_runs, "LARGEST_BLOCK", 8)
    texts = list(looping_texts(2, 60))
    assert find_runs(texts) == [plain_runs(t) for t in texts]


def test_long_texts():
    rng = random.Random(3)
    part = [f"w{rng.randrange(9)}" for _ in range(9_000)]
    text = ["x"] + part * 4 + ["y"] + ["a"] * 40_000 + ["b"] + ["a"] * 40_000
    (start, length, period), *rest = [r for r in find_runs([text])[0] if r[1] > 1_000]
    assert (length, period) == (36_000, 9_000) and start == 1
    assert rest == [(36_002, 40_000, 1), (76_003, 40_000, 1)]


@pytest.mark.parametrize("prime", PRIMES)
def test_transforms_are_exact(prime):
    assert all(prime % d for d in range(2, int(prime ** 0.5) + 1)) and prime < 1 << 25
    rng = np.random.default_rng(4)
    for size in (8, 64, 4_096):
        x, y = rng.integers(0, prime // 2, (2, size)).astype(float)
        product = transform(repeated_runs.centred(transform(x, prime) * transform(y, prime), prime), prime, inverse=True)
        at = 5
        plain = sum(int(x[i]) * int(y[(at - i) % size]) for i in range(size))
        assert (int(product[at]) - plain * size) % prime == 0


def test_report_of_odd_documents(spark):
    # Made-up rows: null, empty and blank texts, a repeated row, a loop, columns named like those inside.
    loop = "Menu Home About " * 20 + "end"
    rows = [(1, None, 0, "a"), (2, "", 0, "a"), (3, " \n", 0, "a"), (4, loop, 0, "a"), (4, loop, 0, "a"), (None, "x y", 0, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, found string")
    got = run_report(docs).collect()
    (one, two) = [r for r in got if r.doc_id == 4]
    assert len(got) == 6 and one == two
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (1, 0, 60, 3, 20_000)
    assert all(r.n_runs == 0 and r.start is None and r.runs_sha256 and r.collapsed_sha256 for r in got if r.doc_id != 4)
    text = docs.where("doc_id = 4").select(repeated_runs.repeated_runs(spark, F.col("text"))["text"].alias("t")).first().t
    assert text == "Menu Home About end" == collapsed(loop.split(), [(0, 60, 3)])
    assert run_report(docs.limit(0)).count() == 0


def test_the_run_with_most_rounds_is_reported(spark):
    # 25 words in 8 1/3 rounds, then 24 in 8: a ratio that must be compared exactly.
    text = " ".join(["a", "b", "c"] * 8 + ["a", "|"] + ["d", "e", "f"] * 8 + ["|"] + ["g", "h", "i"] * 8 + ["g"])
    got = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (got.n_runs, got.start, got.length, got.period, got.exponent_milli) == (3, 0, 25, 3, 8_333)
