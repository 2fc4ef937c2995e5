"""Find benchmark passages inside documents with an Aho-Corasick automaton.

Texts are compared as sequences of lower-cased words, so punctuation, layout
and letter case do not hide a copy.  Every run of ``window`` consecutive words
of a benchmark item is one pattern; a single scan of a document finds all
patterns at once, and word offsets lead back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.session import ship_package

RESULT = ("n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean, "
          "spans array<struct<begin:int,end:int>>")

#: Letters a-z, digits and every byte of a non-ASCII character make words; A-Z become a-z, the rest blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


def one_line(words: list[bytes]) -> str:
    """Words with a blank on both sides of each; one character stands for one byte."""
    return f" {b' '.join(words).decode('latin-1')} "


class BenchmarkScanner:
    """Automata over the word windows of benchmark items.

    ``parts`` are lists of ``(item_id, text)``.  Usually there is one; a large
    benchmark is cut into several, which are scanned one after another so that
    only one automaton is in memory.
    """

    def __init__(self, parts: list[list[tuple]], window: int):
        self.parts, self.window, self.built = parts, window, None

    def automaton(self, part: int):
        if self.built and self.built[0] == part:
            return self.built[1]
        owners: dict[str, tuple[int, set]] = {}
        for item, text in self.parts[part]:
            words = words_of(text)
            for at in range(max(1, len(words) - self.window + 1) if words else 0):
                run = words[at:at + self.window]
                owners.setdefault(one_line(run), (len(run), set()))[1].add(item)
        found = ahocorasick.Automaton()
        for key, value in owners.items():
            found.add_word(key, value)
        found.make_automaton()
        self.built = (part, found if owners else None)
        return self.built[1]

    def scan(self, texts: list[str | None]) -> list[tuple]:
        """For each text the fields of ``RESULT``."""
        worded = [words_of(t) for t in texts]
        hits: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        for part in range(len(self.parts)):
            automaton = self.automaton(part)
            if automaton is None:
                continue
            for i, words in enumerate(worded):
                line, done, at = one_line(words), 0, 0
                for end, (size, owners) in automaton.iter(line):
                    at, done = at + line.count(" ", done, end), end
                    hits[i].append((at - size, at))
                    items[i] |= owners
        return [self.result(t, w, h, o) for t, w, h, o in zip(texts, worded, hits, items)]

    @staticmethod
    def result(text: str | None, words: list[bytes], hits: list[tuple[int, int]], items: set) -> tuple:
        ids = ",".join(sorted(str(i) for i in items if i is not None))
        merged: list[list[int]] = []
        for begin, end in sorted(hits):
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([begin, end])
        spans = []
        if merged:
            at = np.array([m.span() for m in WORD.finditer(text)])
            spans = [{"begin": int(at[b, 0]), "end": int(at[e - 1, 1])} for b, e in merged]
        return (len(words), sum(e - b for b, e in merged), len(items),
                sha256(ids.encode()).hexdigest(), bool(merged), spans)


def benchmark_scanner(benchmark: DataFrame, window: int = 10, part_bytes: int = 4_000_000) -> BenchmarkScanner:
    """Read the benchmark items ``(item_id, text)`` in parts of about ``part_bytes``.

    The text of a test set is small beside a corpus; its size is still measured
    and a larger one is only held in parts, each with its own automaton.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts: list[list[tuple]] = [[] for _ in range(-(-size // part_bytes) or 1)]
    for i, row in enumerate(items.orderBy("item_id", "text").toLocalIterator()):
        parts[i % len(parts)].append((row.item_id, row.text))
    return BenchmarkScanner(parts, window)


def contamination(spark, scanner: BenchmarkScanner, text: Column) -> Column:
    """Struct column with what the benchmark shares with a text.

    ``n_words`` and ``n_hit`` count the words of the text and those inside a
    benchmark window, ``n_items`` the items concerned, ``items_sha256`` digests
    their sorted ids, ``spans`` gives the character ranges in the original
    text.  Null and empty texts have no words and are never contaminated; an
    item without an id still marks words.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast((scanner.parts, scanner.window))
    names = [part.split()[0] for part in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = BenchmarkScanner(*shared.value)
        for texts in batches:
            yield pd.DataFrame(local.scan(list(texts)), columns=names)

    return scan(text)
