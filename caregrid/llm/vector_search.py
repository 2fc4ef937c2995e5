"""Nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately; a pair of centroids is a
cell.  A query visits cells in the order of the summed distance of its halves
to the two centroids until it has met enough vectors, and these are ranked by
their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.session import run_folder, ship_package
from caregrid.sources.tables import write_table

GROUP_ROWS = 8192


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of rows with an id and a finite vector other than zero, of the commonest length."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists(v, lambda x: x != 0))
    width = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("embedding") == (width["n"] if width else 0))


def centroids(points: np.ndarray, k: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """k-means centres of a sample, at most ``k``."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = square_distances(points, centres).argmin(1)
        for j in np.unique(nearest):
            centres[j] = points[nearest == j].mean(0)
    return centres


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a ** 2).sum(1)[:, None] + (b ** 2).sum(1) - 2 * a @ b.T


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """All centroid pairs in ascending order of summed distance.

    ``first`` and ``second`` are a query's distances to the centroids of each
    half.  A heap holds the frontier: a pair enters once one of the pairs just
    before it in sorted order has left.
    """
    a, b = np.argsort(first), np.argsort(second)
    heap, met = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]) * len(second) + int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in met:
                met.add((i, j))
                heapq.heappush(heap, (first[a[i]] + second[b[j]], i, j))


def closest(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest entries of each query by exact distance, ties to the smaller id."""
    found = []
    if len(queries) and len(entries):
        ids, x = entries["vec_id"].to_numpy(), np.stack(entries["embedding"])
        rough = square_distances(np.stack(queries["embedding"]), x)
        for query, vector, row in zip(queries["query_id"], queries["embedding"], rough):
            row[ids == query] = np.inf
            limit = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
            near = np.flatnonzero((row <= limit + 1e-9 * (1 + abs(limit))) & (row < np.inf))
            exact = np.sqrt(((x[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, centres: int = 16, visit_share: float = 0.7,
                    least_visited: int = 2_000, sample_rows: int = 20_000) -> DataFrame:
    """For each query row of ``vectors`` its ``k`` nearest other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision.  Centroids are fitted on at most
    ``sample_rows`` vectors; every vector is indexed.  A query ranks the
    vectors of the nearest cells until it has met ``visit_share`` of all and at
    least ``least_visited``, so small tables are searched exactly.  Vectors
    that are null, zero, of odd length or not finite take no part; a query
    that repeats an id counts once.

    A crowded cell and its queries are cut into groups of about ``GROUP_ROWS``
    rows, every pair of which is ranked in its own task.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    good = usable_vectors(vectors)
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    points = np.stack(sample["embedding"])
    half = max(1, points.shape[1] // 2)
    books = centroids(points[:, :half], centres), centroids(points[:, half:], centres)

    @F.pandas_udf("int")
    def cell_of(embedding: pd.Series) -> pd.Series:
        x = np.stack(embedding)
        a, b = (square_distances(part, book).argmin(1) for part, book in zip((x[:, :half], x[:, half:]), books))
        return pd.Series(a * len(books[1]) + b, dtype="int32")

    entries = write_table(good.withColumn("cell", cell_of("embedding")), run_folder(spark, "vector_search"))
    sizes = {r["cell"]: r["count"] for r in entries.groupBy("cell").count().collect()}
    enough = max(least_visited, visit_share * sum(sizes.values()))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["embedding"])
            first, second = square_distances(x[:, :half], books[0]), square_distances(x[:, half:], books[1])
            for at, (a, b) in enumerate(zip(first, second)):
                met, cells = 0, []
                for cell in cells_by_distance(a, b):
                    if cell in sizes:
                        cells.append(cell)
                        met += sizes[cell]
                        if met >= enough:
                            break
                yield batch.iloc[[at] * len(cells)].assign(cell=cells)

    queries = entries.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding").dropDuplicates(["query_id"])
    query_groups = -(-queries.count() // GROUP_ROWS) or 1
    entry_groups = F.ceil(F.element_at(F.create_map(*[F.lit(x) for cell in sizes.items() for x in cell]), F.col("cell"))
                          / GROUP_ROWS).cast("int")
    visits = queries.mapInPandas(visit, "query_id bigint, embedding array<double>, cell int")
    visits = (visits.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_groups)).cast("int"))
              .withColumn("e", F.explode(F.sequence(F.lit(0), entry_groups - 1))))
    spread = (entries.withColumn("e", F.pmod(F.xxhash64("vec_id"), entry_groups).cast("int"))
              .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1)))))
    near = visits.groupBy("cell", "q", "e").cogroup(spread.groupBy("cell", "q", "e")).applyInPandas(
        lambda a, b: closest(a, b, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
