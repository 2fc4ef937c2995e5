"""Read a folder of landed tables (one Parquet dataset per entity)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class TableFolder:
    """Lazily opened tables ``<folder>/<name>.parquet``.

    Each table is opened once on first use, so a job only lists the files it
    needs; column pruning and filters reach the Parquet scan through Catalyst.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._open: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}{self.suffix}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self.spark.read.parquet(self.path(name))
        return self._open[name]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a model table as Parquet at a new path and return it read back.

    Reading the written files back cuts the lineage, so later stages (marts,
    checks) scan the stored table instead of recomputing the joins.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_measured(df: DataFrame, path: str, metrics: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """Write a table like :func:`write_table` and count things about its rows on the way.

    ``metrics`` are aggregates that count, such as ``count_if``; they are 0 for
    an empty table.  They are taken in the tasks that write, of which each counts
    once even if it had to be repeated, so no second scan is needed.
    """
    seen = Observation()
    stored = write_table(df.observe(seen, *[metric.alias(name) for name, metric in metrics.items()]), path)
    found = seen.get
    return stored, {name: found.get(name) or 0 for name in metrics}
