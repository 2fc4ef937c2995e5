"""Write conversations as training text and read them back.

All work is done by Spark expressions.  A conversation becomes one string in
which control strings mark the turns; texts that contain a control string of
this or another common template are escaped, so no user can forge a turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, SAYS, MORE, END = "<|begin|>", "<|says|>", "<|more|>", "<|end|>"
#: Control strings that must not appear inside a text: those above and those of widespread chat templates.
CONTROL = (BEGIN, SAYS, MORE, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>",
           "<|im_end|>", "<|endoftext|>", "<|eot_id|>", "<|start_header_id|>", "<|end_header_id|>")

BLOCK = 256


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of every control string, and before every backslash."""
    inside = [f"(?<={re.escape(c[0])}){re.escape(c[1])}(?={re.escape(c[2:])})" for c in CONTROL]
    return F.regexp_replace(text, F.lit("|".join([r"\\", *inside])), F.lit(r"\\$0"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, F.lit(r"(?s)\\(.)"), F.lit("$1"))


def blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items, so that work per item does not grow with the whole array."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)),
                       lambda at: F.slice(items, at + 1, F.lit(BLOCK)))


def block_spans(pieces: Column) -> Column:
    """Length of some successive pieces in code points, and the spans among them to learn from, counted from 0."""
    return F.aggregate(
        pieces, F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans")),
        lambda acc, p: F.struct(
            (acc["length"] + F.length(p["head"]) + F.length(p["body"])).alias("length"),
            F.when(p["learn"], F.array_append(acc["spans"], F.struct(
                (acc["length"] + F.length(p["head"])).alias("begin"), F.length(p["body"]).alias("length"))))
            .otherwise(acc["spans"]).alias("spans")))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are
    sorted by number; neighbours of the same role are merged into one marked
    turn whose texts stay separable.  ``loss_spans`` lists the ``begin`` (from
    1) and ``length`` in code points of every text of ``learn_role``, the part
    a model learns from.  Null texts and roles count as empty; rows without a
    turn number come first; equal numbers are ordered by role, then text;
    repeated rows and a null ``conv_id`` are kept.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    role_before = lambda i: F.col("turns")[i - 1]["role"]
    piece = lambda t, i: F.struct(
        F.when((i > 0) & (role_before(F.greatest(i, F.lit(1))) == t["role"]), F.lit(MORE))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(BEGIN), escape(t["role"]), F.lit(SAYS))).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == learn_role).alias("learn"))
    pieces = sorted_turns.select("conv_id", F.transform("turns", piece).alias("pieces"))
    text = F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), ""), F.lit(END))
    in_blocks = pieces.select("conv_id", text.alias("formatted"), F.transform(blocks(F.col("pieces")), block_spans).alias("blocks"))
    starts = F.aggregate("blocks", F.array(F.lit(1)), lambda acc, b: F.array_append(acc, F.element_at(acc, -1) + b["length"]))
    placed = F.zip_with("blocks", F.slice(starts, 1, F.size("blocks")), lambda b, start: F.transform(b["spans"], lambda s: F.struct(
        (start + s["begin"]).alias("begin"), s["length"].alias("length"))))
    return in_blocks.select("conv_id", "formatted", F.flatten(placed).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, re.escape(END)), lambda b: b != "")
    def turns(block):
        body = F.split(F.substring_index(block, SAYS, -1), re.escape(MORE))
        role = unescape(F.substring_index(F.replace(block, F.lit(BEGIN)), SAYS, 1))
        return F.transform(body, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, without escapes."""
    def learned(spans):
        first, last = spans[0]["begin"], F.element_at(spans, -1)
        part = F.array(F.substring(formatted, first, last["begin"] + last["length"] - first))  # cut once for all its spans
        return F.transform(part, lambda text: F.array_join(F.transform(
            spans, lambda s: unescape(F.substring(text, s["begin"] - first + 1, s["length"]))), ""))[0]

    return F.array_join(F.transform(F.filter(blocks(loss_spans), lambda b: F.size(b) > 0), learned), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check sums of formatted conversations, taken from what can be read back.

    ``turns_sha256`` digests role, line feed, text, line feed for every turn;
    ``loss_chars`` and ``loss_sha256`` describe the learned text.
    """
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
