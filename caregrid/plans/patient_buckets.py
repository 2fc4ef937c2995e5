"""Patient profile history kept up to date bucket by bucket.

A feed of profile changes touches few patients.  The history is therefore
stored in buckets of patients, and ``merge_feed`` rewrites only the buckets that
a feed touches.  Next to its versions each bucket keeps the changes received so
far.  Versions are always derived from the first snapshot and all changes, so
the result does not depend on how the changes were split into feeds.

Every bucket lies in the folder of the run that wrote it last.  One small file,
written at the end of a run, says which run that is; a stopped run changes
nothing and can simply be run again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.entities import SCHEMAS
from caregrid.plans.profiles import scd2_apply_changes
from caregrid.sources import lake

SNAPSHOT, CHANGES, VERSIONS = "snapshot", "changes", "versions"


@dataclass(frozen=True)
class BucketState:
    """A published state: number of buckets, the run of the snapshot, and the run that wrote each bucket last."""

    buckets: int
    first_run: str
    runs: dict[int, str]


def read_state(spark: SparkSession, root: str) -> BucketState:
    """The newest published state."""
    names = lake.list_dirs(spark, f"{root}/states")
    if not names:
        raise ValueError(f"no patient history in {root}")
    state = json.loads(lake.read_text_file(spark, f"{root}/states/{names[-1]}/state"))
    return BucketState(state["buckets"], state["first_run"], {int(b): run for b, run in state["runs"].items()})


def _publish(spark: SparkSession, root: str, run_id: str, state: BucketState) -> None:
    text = json.dumps({"buckets": state.buckets, "first_run": state.first_run, "runs": state.runs}, sort_keys=True)
    lake.write_text_file(spark, f"{root}/states/state={run_id}/state", text)


def bucket_of(buckets: int) -> Column:
    """Bucket of a row by its patient; rows without a patient share one."""
    return F.pmod(F.xxhash64("patient_id"), F.lit(buckets)).cast("int")


def _write(df: DataFrame, root: str, table: str, run_id: str, buckets: int) -> list[int]:
    """Write rows into one folder per bucket, a large bucket over several tasks; return the buckets written."""
    path = f"{root}/{table}/run={run_id}"
    df.withColumn("bucket", bucket_of(buckets)).repartitionByRange("bucket", "patient_id").write.partitionBy("bucket").parquet(path)
    return [int(name.partition("=")[2]) for name in lake.list_dirs(df.sparkSession, path) if name.startswith("bucket=")]


def _read(spark: SparkSession, root: str, table: str, schema, runs: dict[int, str]) -> DataFrame:
    """The given buckets of a stored table, each from its run."""
    paths = [f"{root}/{table}/run={run}/bucket={bucket}" for bucket, run in sorted(runs.items())]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def build_history(history: DataFrame, root: str, buckets: int = 1_024) -> None:
    """Store and publish a first snapshot of the profile history.

    Choose ``buckets`` so that one holds some hundred megabytes.
    """
    spark, run_id = history.sparkSession, lake.new_run_id()
    _write(history, root, SNAPSHOT, run_id, buckets)
    stored = spark.read.schema(history.schema).parquet(f"{root}/{SNAPSHOT}/run={run_id}")
    merged = scd2_apply_changes(stored, spark.createDataFrame([], SCHEMAS["profile_change_feed"]))
    written = _write(merged, root, VERSIONS, run_id, buckets)
    _publish(spark, root, run_id, BucketState(buckets, run_id, {b: run_id for b in written}))


def merge_feed(feed: DataFrame, root: str) -> list[int]:
    """Merge a feed into the stored history; return the buckets rewritten.

    An empty feed rewrites nothing.  A feed that is merged again changes no version.
    """
    spark, run_id = feed.sparkSession, lake.new_run_id()
    state, schema = read_state(spark, root), SCHEMAS["profile_change_feed"]
    touched = [r.bucket for r in feed.select(bucket_of(state.buckets).alias("bucket")).distinct().collect()]
    if not touched:
        return []
    earlier = {b: state.runs[b] for b in touched if state.runs.get(b, state.first_run) != state.first_run}
    changes = _read(spark, root, CHANGES, schema, earlier).unionByName(feed.select(*schema.fieldNames())).distinct()
    _write(changes, root, CHANGES, run_id, state.buckets)
    snapshot = (spark.read.parquet(f"{root}/{SNAPSHOT}/run={state.first_run}")
                .where(F.col("bucket").isin(touched)).drop("bucket"))
    merged = scd2_apply_changes(snapshot, _read(spark, root, CHANGES, schema, {b: run_id for b in touched}))
    _write(merged, root, VERSIONS, run_id, state.buckets)
    _publish(spark, root, run_id, BucketState(state.buckets, state.first_run, state.runs | {b: run_id for b in touched}))
    return sorted(touched)


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions as last published."""
    versions = scd2_apply_changes(*(spark.createDataFrame([], SCHEMAS[e]) for e in ("patient_profile_history", "profile_change_feed")))
    return _read(spark, root, VERSIONS, versions.schema, read_state(spark, root).runs)
