"""Hard negatives for contrastive training.

For an anchor and one of its best positives, a hard negative is a row of
another label that scores high, yet clearly below the positive.  Anchors are
taken in blocks and joined by a spanning tree of short edges.  By the
Cauchy-Schwarz inequality the score of a candidate at an anchor lies within
``edge length * candidate norm`` of its score at the parent anchor, so only
candidates whose bounds reach into the wanted window are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.session import run_folder, ship_package
from caregrid.sources.tables import write_table

ROWS_AT_ONCE = 1_024


@dataclass
class AnchorTree:
    """A block of anchors, parents before children; the first is its own parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """Join each anchor in turn to the nearest one already in the tree (Prim's method).

    Edges are a trifle long, so that bounds hold in spite of rounding.
    """
    n = len(ids)
    order, parent, edge = [0], np.zeros(n, dtype=np.int64), np.zeros(n)
    near, gap = np.zeros(n, dtype=np.int64), ((vectors - vectors[0]) ** 2).sum(1)
    gap[0] = np.inf
    for at in range(1, n):
        new = int(gap.argmin())
        parent[at], edge[at] = near[new], np.sqrt(gap[new]) + 1e-9 * np.abs(vectors[new]).sum()
        order.append(new)
        gaps = ((vectors - vectors[new]) ** 2).sum(1)
        closer = gaps < gap
        near[closer] = at
        gap = np.where(closer, gaps, gap)
        gap[order] = np.inf
    return AnchorTree(ids[order], labels[order], vectors[order], parent, edge)


class WindowSearch:
    """The best candidates of each anchor in its score windows, over any number of batches.

    ``low`` and ``high`` hold one row of window limits per anchor; a window
    whose lower limit exceeds the upper one is empty.  The ``keep`` highest
    scores of a window stay, ties to the smaller id, and its lower limit rises
    to the last of them.
    """

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool):
        self.tree, self.low, self.high, self.keep, self.same_label = tree, low.copy(), high, keep, same_label
        self.low[low > high] = np.inf
        self.best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Look at a batch of candidates, going down the tree from exact scores at its root."""
        tree, norms = self.tree, np.sqrt((x ** 2).sum(1)) * (1 + 1e-9) + 1e-9
        scores, slack = np.empty((len(tree.ids), len(x))), np.zeros((len(tree.ids), len(x)))
        scores[0] = x @ tree.vectors[0]
        for at, up in enumerate(tree.parent):
            if at:
                scores[at], slack[at] = scores[up], slack[up] + tree.edge[at] * norms
            least, most = self.low[at].min(), self.high[at].max()
            if least == np.inf:
                continue
            within = (scores[at] + slack[at] >= least) & (scores[at] - slack[at] <= most)
            within &= ((labels == tree.labels[at]) == self.same_label) & (ids != tree.ids[at])
            hits = np.flatnonzero(within)
            if len(hits):
                scores[at, hits], slack[at, hits] = x[hits] @ tree.vectors[at], 0
                self._keep(at, ids[hits], scores[at, hits])

    def _keep(self, at: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for w, (low, high) in enumerate(zip(self.low[at], self.high[at])):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                old_ids, old_scores = self.best.get((at, w), (ids[:0], scores[:0]))
                found, value = np.append(old_ids, ids[inside]), np.append(old_scores, scores[inside])
                first = np.lexsort((found, -value))[:self.keep]
                self.best[at, w] = found[first], value[first]
                if len(first) == self.keep:
                    self.low[at, w] = value[first[-1]]

    def rows(self) -> pd.DataFrame:
        """What was found, as ``anchor_id``, number of the window, ``vec_id`` and ``score``."""
        parts = [pd.DataFrame({"anchor_id": self.tree.ids[at], "w": w, "vec_id": ids, "score": scores})
                 for (at, w), (ids, scores) in self.best.items()]
        return pd.concat(parts) if parts else pd.DataFrame({"anchor_id": [], "w": [], "vec_id": [], "score": []})


def search_windows(rows: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, keep: int,
                   same_label: bool) -> DataFrame:
    """The ``keep`` best of all ``rows`` in each window of each anchor, ranked from 1.

    Every task sends on its own best only.
    """
    shared = rows.sparkSession.sparkContext.broadcast((tree, low, high))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = WindowSearch(*shared.value, keep, same_label)
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[i:i + ROWS_AT_ONCE]
                found.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["embedding"]))
        yield found.rows()

    rank = F.row_number().over(Window.partitionBy("anchor_id", "w").orderBy(F.desc("score"), "vec_id"))
    found = rows.mapInPandas(search, "anchor_id long, w int, vec_id long, score double")
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def usable_rows(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding)`` of the rows that can take part."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), v.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad))
    width = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (width["n"] if width else 0))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), anchors_at_once: int = 2_048) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on these.  Scores are inner products.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores.  The negatives of a positive are the rows of
    other labels that score highest among those between ``percent[0]`` and
    ``percent[1]`` percent of the positive's score, limits included; a positive
    below zero has none.  Ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows without an id, a label or a vector, with missing or infinite
    components, or with another length than most take no part.  Repeated
    candidate rows each count; an anchor is used once and never meets rows of
    its own id.  An empty table gives an empty result.

    Every row is compared with every anchor.  Anchors come in blocks of about
    ``anchors_at_once``, and only one block with its positives is held in memory
    or sent to the tasks at a time; its result is written before the next.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = run_folder(spark, "hard_negatives")
    rows = write_table(usable_rows(vectors), f"{folder}/rows")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    anchors = write_table(anchors.select("vec_id", "row.*"), f"{folder}/anchors")
    blocks = -(-anchors.count() // anchors_at_once)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"
    if not blocks:
        return spark.createDataFrame([], result)
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toPandas()
        if len(part):
            tree = spanning_tree(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["embedding"]))
            found = block_negatives(rows, tree, positives, negatives, percent)
            write_table(found, f"{folder}/negatives/block={block}")
    return spark.read.schema(result).parquet(f"{folder}/negatives").select("anchor_id", "positive_id", "rank", "negative_id",
                                                                           "positive_score", "negative_score")


def block_negatives(rows: DataFrame, tree: AnchorTree, positives: int, negatives: int,
                    percent: tuple[int, int]) -> DataFrame:
    """Positives, then hard negatives, of one block of anchors."""
    n = len(tree.ids)
    # The anchors themselves already give each other a first limit.
    own = WindowSearch(tree, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), positives, same_label=True)
    for i in range(0, n, ROWS_AT_ONCE):
        own.add(tree.ids[i:i + ROWS_AT_ONCE], tree.labels[i:i + ROWS_AT_ONCE], tree.vectors[i:i + ROWS_AT_ONCE])
    best = search_windows(rows, tree, own.low, own.high, positives, same_label=True).toPandas()

    place = pd.Series(np.arange(n), index=tree.ids)
    at, of = place[best["anchor_id"]].to_numpy(), best["rank"].to_numpy() - 1
    ids, scores = np.zeros((n, positives), dtype=np.int64), np.full((n, positives), np.nan)
    ids[at, of], scores[at, of] = best["vec_id"], best["score"]
    low, high = (np.where(np.isnan(scores), limit, scores * share / 100)
                 for limit, share in zip((np.inf, -np.inf), percent))
    found = search_windows(rows, tree, low, high, negatives, same_label=False)
    pairs = rows.sparkSession.createDataFrame(pd.DataFrame({
        "anchor_id": tree.ids[at], "w": of.astype(np.int32), "positive_id": ids[at, of], "positive_score": scores[at, of]}),
        "anchor_id long, w int, positive_id long, positive_score double")
    return (found.join(F.broadcast(pairs), ["anchor_id", "w"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
