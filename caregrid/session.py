"""Spark session settings and the shared work folder.

The settings favour large inputs: adaptive query execution re-plans joins and
coalesces small shuffle partitions at run time, skew-join splitting is on, and
the session clock is UTC so minute truncation of zone-less timestamps is exact.
Tasks take at most 64 MB of a file or 32 MB of shuffled rows: packed columns
grow tenfold and more in the hash tables and sort buffers of a task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "caregrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings applied."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for k, v in SCALE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the models rely on to an existing session."""
    for k, v in SCALE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change on a running session
            pass


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only when neither is set, as in a local test session, a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="caregrid-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job under the work root."""
    return f"{work_root(spark)}/caregrid/{job}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, root: str | None = None, package: str = "caregrid") -> None:
    """Make a package importable by Python workers (Data Source readers, pandas UDFs).

    Zips the package once per session and adds it with ``addPyFile``; on a
    cluster, shipping the built wheel with ``--py-files`` does the same.
    """
    import os
    import zipfile
    root = root or os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    key = (id(spark.sparkContext), package)
    if key in _SHIPPED:
        return
    fd, path = tempfile.mkstemp(prefix=f"{package}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for dirpath, _, files in os.walk(os.path.join(root, package)):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)
