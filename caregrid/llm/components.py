"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.session import run_folder
from caregrid.sources.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node except the smallest of its component to that one.

    ``links`` has two columns of node ids, in any direction, repeats allowed;
    the result has ``node`` and ``root``.  Each pass hangs the larger
    neighbours of a node on its smallest neighbour, then the smaller ones,
    which halves distances however long a chain is.  Neighbourhoods are only
    reduced to their minimum, so a node with very many links costs one partial
    row per task.  Every pass is written to the shared folder, which cuts the
    lineage; links never reach the driver.
    """
    folder = run_folder(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, seen, step = write_table(edges, f"{folder}/0"), None, 0
    while (state := _state(edges)) != seen:
        seen, step = state, step + 1
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = large.where("node > root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .where("node > root").union(least).distinct())
        edges = write_table(small, f"{folder}/{step}")
    return edges


def _state(edges: DataFrame) -> tuple:
    """Number and order-free digest of the links."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), digest).first())
