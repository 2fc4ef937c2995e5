"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a 64-bit value in
common that differs from each of them in at most ``r`` bits.  So every
fingerprint stands for all variants within ``r`` flipped bits, and equal
variants bring linked fingerprints together.

The variants are shuffled by their leading bits: a fingerprint is sent once
for each distinct prefix that its variants have, and the variants with that
prefix are spelled out where they arrive.  That compares exactly the same
variants as sending each of them, with a small part of the traffic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.components import connected_components
from caregrid.session import run_folder, ship_package
from caregrid.sources.tables import write_table

HASH_SEED = 42
BITS = 64
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text as a signed number.

    Words are separated by ASCII white space and A-Z count as a-z.  Every run
    of ``shingle_words`` words is hashed, repeats included; a bit is set if it
    is set in over half of the hashes.  A shorter text is one shingle; a text
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[shingle_words - 1:] or ends[-1:])
    counts, n = np.zeros(BITS, dtype=np.int64), 0
    hashes = [xxhash.xxh64_intdigest(line[a:b - 1], HASH_SEED) for a, b in spans]
    for at in range(0, len(hashes), BLOCK):
        part = np.array(hashes[at:at + BLOCK], dtype=np.uint64).astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(part)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` for every row; see :func:`simhash`."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in text], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprint("text").alias("fingerprint"))


def flip_masks(low: int, width: int, flips: int) -> list[np.ndarray]:
    """For 0 to ``flips``: all masks with so many of the ``width`` bits from ``low`` set."""
    return [np.array([sum(1 << b for b in bits) for bits in combinations(range(low, low + width), k)], dtype=np.uint64)
            for k in range(flips + 1)]


def ball_size(width: int, flips: int) -> int:
    """Number of variants of ``width`` bits within ``flips`` flipped bits."""
    return sum(len(m) for m in flip_masks(0, width, flips))


def spread_prefixes(rows: DataFrame, depth: int, more: int) -> DataFrame:
    """Replace each row by one for every variant of its next ``more`` bits.

    ``variant`` holds the fingerprint with the flips made so far and ``left``
    the flips that remain for the bits after ``depth``.
    """
    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        masks = {}
        for batch in batches:
            for left, part in batch.groupby("left"):
                masks.setdefault(left, flip_masks(BITS - depth - more, more, left))
                for used, mask in enumerate(masks[left]):
                    variant = part["variant"].to_numpy().view(np.uint64)[:, None] ^ mask
                    yield pd.DataFrame({"prefix": (variant >> np.uint64(BITS - depth - more)).ravel().view(np.int64),
                                        "variant": variant.ravel().view(np.int64),
                                        "fingerprint": np.repeat(part["fingerprint"].to_numpy(), len(mask)),
                                        "left": np.int32(left - used)})

    return rows.mapInPandas(emit, "prefix bigint, variant bigint, fingerprint bigint, left int")


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n - 1`` links that connect the same of ``n`` nodes as ``a``-``b`` do."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for ends in (a, b, label[a], label[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if (new == label).all():
            tied = np.flatnonzero(label != np.arange(n))
            return tied, label[tied]
        label = new


def colliding_links(rows: pd.DataFrame, width: int, max_bits: int) -> pd.DataFrame:
    """Links among fingerprints whose variants meet; all rows share a prefix.

    ``width`` is the number of bits after the prefix.  All fingerprints of one
    variant are within ``max_bits`` of each other, so links to the first one
    connect them; only links that join separate parts are returned.
    """
    known, node = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    variants, owners = [], []
    for left, part in rows.assign(node=node).groupby("left"):
        mask = np.concatenate(flip_masks(0, width, left))
        variants.append((part["variant"].to_numpy().view(np.uint64)[:, None] ^ mask).ravel())
        owners.append(np.repeat(part["node"].to_numpy().astype(np.int32), len(mask)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1]) + 1
    fresh = np.ones(len(variant), dtype=bool)
    fresh[same] = False
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(variant)), 0))[same]
    pairs = np.unique(owner[first].astype(np.int64) * len(known) + owner[same])
    a, b = pairs // len(known), pairs % len(known)
    near = np.bitwise_count((known[a] ^ known[b]).view(np.uint64)) <= max_bits
    a, b = spanning_links(a[near], b[near], len(known))
    return pd.DataFrame({"a": known[a], "b": known[b]})


def link_finder(width: int, max_bits: int):
    return lambda rows: colliding_links(rows, width, max_bits)


def near_links(distinct: DataFrame, max_bits: int, task_variants: int = 4_000_000) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` bits.

    ``distinct`` has one column of distinct fingerprints.  Prefixes are made
    long enough for about ``task_variants`` variants each; those of crowded
    regions are prolonged until they hold no more than that, or all bits.
    ``max_bits`` must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    radius, width = max_bits // 2, BITS
    total = distinct.count() * ball_size(BITS, radius)
    step = min(BITS, max(4, (total // task_variants).bit_length()))
    rows = distinct.select(F.col("fingerprint").alias("variant"), "fingerprint", F.lit(radius).alias("left"))
    rows = rows.repartition(max(1, total // task_variants), "fingerprint")
    links, depth = None, 0
    while rows is not None:
        rows, depth = spread_prefixes(rows, depth, step), depth + step
        width = BITS - depth
        weight = F.element_at(F.array(*[F.lit(ball_size(width, k)) for k in range(radius + 1)]), F.col("left") + 1)
        crowded = rows.groupBy("prefix").agg(F.sum(weight).alias("n")).where(F.col("n") > task_variants * 2).select("prefix")
        ready, rest = rows, None
        if width and not crowded.isEmpty():
            ready, rest = rows.join(crowded, "prefix", "left_anti"), rows.join(crowded, "prefix", "left_semi")
        found = ready.groupBy("prefix").applyInPandas(link_finder(width, max_bits), "a bigint, b bigint")
        links = found if links is None else links.union(found)
        rows, step = rest, min(8, width)
    return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group, for every row of ``docs``.
    ``text_key``, a hash of the text, tells rows with the same id apart, and
    ``root``, a fingerprint of the group, names it even without any id.
    Null and empty texts share fingerprint 0.  Repeated rows are returned as
    often as they occur; rows without an id are grouped but never name a
    group, and a group of only such rows has a null ``component_id``.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    marked = write_table(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    grouped = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(names.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root")).drop("_root", "first_id")
    return marked.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key", "root")


def keep_first_of_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group that :func:`near_duplicate_groups` found in it.

    That is the row with the smallest id; rows without an id come last.  An id
    given to different texts can stand for several groups and then stays as
    often.  Of rows repeating an id and a text one is kept.
    """
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    first = first.select(F.struct("first.doc_id", "first.text_key").alias("row"))
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"))
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(1)))
    return rows.join(first, "row", "left_semi").withColumn("place", place).where("place = 1").select("doc.*")
