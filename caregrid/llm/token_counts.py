"""Token counts of texts without encoding them whole.

A byte-level tokenizer splits a text into pieces (a word with the blank before
it, a number, a run of signs) and encodes each piece by itself, so a text has
as many tokens as its pieces together.  The lengths of frequent pieces travel
to every task in one small table; a piece that is not in it is encoded once
and then kept in the worker's own cache.  Pieces are never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caregrid.session import ship_package

# How byte-level tokenizers with the GPT-2 vocabulary layout split a text.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONGEST_KEPT = 48
MOST_KEPT = 400_000


class PieceLengths(dict):
    """Tokens of each known piece; looking up another one encodes it.

    Pieces up to ``LONGEST_KEPT`` characters are kept, ``MOST_KEPT`` at most
    before the cache starts anew.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[piece] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON file would, from the lengths of pieces."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.cached = PieceLengths(self.tokenizer)
        self.alike: set[str] = set()
        self.unlike: set[str] = set()

    def splits_alike(self, text: str) -> bool:
        """Whether ``PIECE`` splits the text as the tokenizer does.

        The two may follow different Unicode versions, so every new character
        is tried once beside a letter, a digit, a sign and a blank.
        """
        seen = set(text)
        for c in seen - self.alike - self.unlike:
            trial = f"a{c}1{c}.{c}\n"
            own = [m.span() for m in PIECE.finditer(trial)]
            same = own == [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(trial)]
            (self.alike if same else self.unlike).add(c)
        return self.unlike.isdisjoint(seen)

    def count(self, text: str | None, frequent: dict[str, int]) -> int:
        """Tokens of a text; ``frequent`` is asked before the worker's cache."""
        if not text:
            return 0
        if any(s in text for s in self.special) or not (text.isascii() or self.splits_alike(text)):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = PIECE.findall(text)
        known = list(map(frequent.get, pieces))
        if None not in known:
            return sum(known)
        cached = self.cached
        return sum(cached[p] if n is None else n for p, n in zip(pieces, known))


@lru_cache(maxsize=2)
def token_counter(tokenizer_json: str) -> TokenCounter:
    """The counter of a tokenizer, kept with its cache for all tasks of a worker process."""
    return TokenCounter(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file, checked to be one that encodes every piece by itself."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    given = json.loads(text)
    split = given["pre_tokenizer"] or {}
    if (given["normalizer"] or given["model"]["type"] != "BPE" or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalisation")
    return text


def frequent_pieces(texts: DataFrame, tokenizer_json: str, sample_rows: int, table_size: int) -> dict[str, int]:
    """Lengths of the commonest pieces in about ``sample_rows`` texts, ``table_size`` at most.

    One task counts the sampled texts.  The table only saves time: whatever it
    holds, counts are the same.
    """

    def count_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.iloc[:, 0].dropna():
                seen.update(PIECE.findall(text))
            if len(seen) > 20 * table_size:
                seen = Counter(dict(seen.most_common(10 * table_size)))
        common = [p for p, _ in seen.most_common(table_size) if len(p) <= LONGEST_KEPT]
        lengths = token_counter(tokenizer_json).cached
        yield pd.DataFrame({"piece": common, "n": [lengths[p] for p in common]})

    share = min(1.0, sample_rows / max(texts.count(), 1))
    found = texts.sample(share, seed=5).limit(sample_rows).mapInPandas(count_pieces, "piece string, n int").toPandas()
    return dict(zip(found["piece"], found["n"].tolist()))


def token_count(texts: DataFrame, text: str, tokenizer_path: str, sample_rows: int = 2_000,
                table_size: int = 20_000) -> Column:
    """Tokens of the column ``text`` of ``texts``, as a long column of that table.

    Equals the length of the tokenizer's own encoding of the whole text without
    begin and end tokens; strings of special tokens inside a text count as that
    one token.  Null and empty texts have none.  Repeated rows and further
    columns do not matter; an empty table gives an empty column.
    """
    spark = texts.sparkSession
    ship_package(spark)
    tokenizer_json = read_tokenizer(tokenizer_path)
    frequent = frequent_pieces(texts.select(text), tokenizer_json, sample_rows, table_size)
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent))

    @F.pandas_udf("long")
    def count(column: pd.Series) -> pd.Series:
        file, table = shared.value
        counter = token_counter(file)
        return pd.Series([counter.count(t, table) for t in column], dtype="int64")

    return count(F.col(text))
