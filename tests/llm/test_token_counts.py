"""Token counts against the tokenizer's own encoding of whole texts."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caregrid.llm.token_counts import TokenCounter, read_tokenizer, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "byte_bpe_50k.json")

# Made-up texts: blanks of all kinds, contractions, signs, scripts, unassigned characters, a special token's string.
TEXTS = [None, "", " ", "\n\n  \t x", "It's   we'll go  on'S", "<|endoftext|>", "a <|endoftext|><|endoftext|> b", "12³½ v2.0--",
         "naïve Straße 東京都 مرحبا \U0001f600\U0001f9ff", "՘x࢏1 \U00033000\U00033001", "x" * 70_000, "word " * 50_000,
         "a\u0000b﻿‍", "same", "same"]


def expected(texts):
    whole = Tokenizer.from_file(PATH)
    return [len(whole.encode(t, add_special_tokens=False).ids) if t else 0 for t in texts]


def test_counts_equal_whole_encodings(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n_tokens long, text string")
    for table_size in (1, 10_000):  # the table of frequent pieces never changes a count
        got = docs.select("n_tokens", token_count(docs, "text", PATH, table_size=table_size).alias("found")).orderBy("n_tokens").collect()
        assert [r.found for r in got] == expected(TEXTS)
    empty = docs.limit(0)
    assert empty.select(token_count(empty, "text", PATH)).count() == 0


def test_every_kind_of_character_is_counted_right():
    counter, texts = TokenCounter(read_tokenizer(PATH)), []
    for first in range(0, 0x30000, 97):
        texts.append("".join(f"a{chr(c)}1{chr(c)}, " for c in range(first, first + 5) if not 0xD800 <= c < 0xE000))
    assert [counter.count(t, {}) for t in texts] == expected(texts)


def test_the_cache_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr("caregrid.llm.token_counts.MOST_KEPT", 3)
    counter = TokenCounter(read_tokenizer(PATH))
    text = "one two three four five one two " * 3
    assert counter.count(text, {" two": 1}) == expected([text])[0] and len(counter.cached) <= 3


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        read_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([("two words", 1, "x")], "text string, piece int, n string")
    assert docs.select("*", token_count(docs, "text", PATH).alias("t")).where(F.col("t") == 2).count() == 1
