"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caregrid.llm.hard_negatives import hard_negatives, spanning_tree

VECTORS = "vec_id long, label int, embedding array<double>, score string"


def plain_negatives(rows, every):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    x, found = np.array([r[2] for r in rows]), set()
    for anchor in np.flatnonzero(ids % every == 0):
        score = x @ x[anchor]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != ids[anchor]]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            hard = [i for i in order if labels[i] != labels[anchor]
                    and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]][:10]
            found |= {(ids[anchor], ids[positive], rank, ids[i], score[positive], score[i]) for rank, i in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("spread, anchors_at_once", [(1, 2_048), (30, 2_048), (6, 7)])
def test_negatives_match_all_pairs(spark, spread, anchors_at_once):
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(6, 12)) * 10
    x = np.floor(centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 12)) * spread)
    x[10:30] = x[50]  # ties
    rows = [(i, int(rng.integers(0, 5)), v.tolist(), "x") for i, v in enumerate(x)]
    # Made-up rows that take no part.
    bad = [(None, 1, [1.0] * 12, "x"), (900, None, [1.0] * 12, "x"), (910, 1, None, "x"), (920, 1, [float("nan")] * 12, "x"),
           (930, 1, [None] * 12, "x"), (940, 1, [float("inf")] * 12, "x"), (950, 1, [1.0], "x")]
    got = hard_negatives(spark.createDataFrame(rows + bad, VECTORS), F.col("vec_id") % 10 == 0, anchors_at_once=anchors_at_once)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 10)


def test_few_rows_and_none(spark):
    vectors = spark.createDataFrame([(0, 1, [1.0, 0.0], "x"), (0, 1, [1.0, 0.0], "x"), (1, 1, [2.0, 0.0], "x"), (2, 2, [1.0, 5.0], "x"),
                                     (3, 2, [-1.0, 5.0], "x")], VECTORS)
    got = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 2.0, 1.0)]
    for empty in (vectors.limit(0), vectors.where("vec_id = 1")):
        assert hard_negatives(empty, F.col("vec_id") == 0).count() == 0


def test_tree_joins_near_anchors():
    x = np.array([[0.0], [10.0], [1.0], [11.0], [2.0]])
    tree = spanning_tree(np.arange(5), np.zeros(5), x)
    assert tree.ids.tolist() == [0, 2, 4, 1, 3] and tree.parent.tolist() == [0, 0, 1, 2, 3]
    assert np.allclose(tree.edge, [0, 1, 1, 8, 1])
