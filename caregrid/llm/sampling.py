"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    usable: Column | None = None) -> DataFrame:
    """At most ``max_rows`` labelled texts as ``(doc_id, text, label)``.

    Takes the rows with the smallest hash of their id, up to half of
    ``max_rows`` for each of the labels 0 and 1, so a rare label is well
    represented and reruns pick the same rows.  ``usable`` restricts the label
    rows that may be seen.  Rows without an id or a label take no part; of
    contradicting labels for one id the larger counts; of rows repeating an id
    one is used.  The chosen ids are broadcast: ``max_rows`` bounds them.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        known = known.where(usable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == y).orderBy(order, "doc_id").limit(max_rows // 2) for y in (0, 1)]
    return (docs.select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .dropDuplicates(["doc_id"]))


def class_weights(labels, base_rate: float):
    """Weights that give a balanced sample the label's natural share again."""
    import numpy as np

    share = min(max(float(labels.mean()), 1e-6), 1 - 1e-6)
    return np.where(labels == 1, base_rate / share, (1 - base_rate) / (1 - share))


def base_rate(labels: DataFrame, label: str, usable: Column | None = None) -> float:
    """Share of label 1 among the usable label rows, 0.5 if there are none."""
    rows = labels.where(usable) if usable is not None else labels
    found = rows.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if found is None else min(max(found, 1e-3), 1 - 1e-3)
