"""Exactly-once per-batch sink and the reader of its latest rows."""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.sources import lake


def batch_dir(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/batch_id={batch_id:012d}"


def idempotent_batch_writer(output_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch once, tagged with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = batch_dir(output_dir, batch_id)
        if lake.committed_attempt(spark, target):
            return
        (batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{target}/attempt={uuid.uuid4().hex}"))
    return write


def _batch_number(name: str) -> int:
    return int(name.split("=", 1)[1])


def newest_base(spark: SparkSession, output_dir: str) -> tuple[int, str] | None:
    """Newest committed compacted base: (last batch id it covers, folder)."""
    for name in reversed(lake.list_dirs(spark, output_dir)):
        if name.startswith("base_through="):
            attempt = lake.committed_attempt(spark, f"{output_dir.rstrip('/')}/{name}")
            if attempt:
                return _batch_number(name), attempt
    return None


def committed_batches(spark: SparkSession, output_dir: str, after: int = -1) -> list[str]:
    out = []
    for name in lake.list_dirs(spark, output_dir):
        if name.startswith("batch_id=") and _batch_number(name) > after:
            attempt = lake.committed_attempt(spark, f"{output_dir.rstrip('/')}/{name}")
            if attempt:
                out.append(attempt)
    return out


def _current_rows(spark: SparkSession, output_dir: str, keys: list[str], values: list[str]) -> DataFrame | None:
    base = newest_base(spark, output_dir)
    paths = ([base[1]] if base else []) + committed_batches(spark, output_dir, base[0] if base else -1)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "_batch_id"), F.col("_batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values + ["_batch_id"]])


def compact(spark: SparkSession, output_dir: str, keys: list[str], values: list[str]) -> str | None:
    """Fold the newest base and all later batches into a new base.

    The new base is written to a new attempt under ``base_through=<last batch
    id>`` and committed by ``_SUCCESS``; readers switch to it only once
    committed, and the folders it replaces are left in place (nothing is
    deleted), so compaction can run beside a live stream and be retried after
    a failure.
    """
    current = _current_rows(spark, output_dir, keys, values)
    if current is None:
        return None
    last = current.agg(F.max("_batch_id")).collect()[0][0]
    base_dir = f"{output_dir.rstrip('/')}/base_through={last:012d}"
    done = lake.committed_attempt(spark, base_dir)
    if done:
        return done
    target = f"{base_dir}/attempt={uuid.uuid4().hex}"
    current.write.mode("errorifexists").parquet(target)
    return target


def latest_rows(spark: SparkSession, output_dir: str, keys: list[str], values: list[str],
                empty_schema) -> DataFrame:
    """Latest emitted row per key: the newest compacted base plus the batches after it.

    ``max_by`` over the batch id is a decomposable aggregate, so each task
    pre-reduces its rows and a hot key (e.g. the null key) costs one partial
    row per task.
    """
    current = _current_rows(spark, output_dir, keys, values)
    if current is None:
        return spark.createDataFrame([], empty_schema)
    return current.drop("_batch_id")
