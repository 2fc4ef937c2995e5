"""The daily run: ingest, land, check, build, check, publish, mark ready.

``ingest_daily_snapshot`` pulls every entity from its paged source into dated
raw snapshots and writes their manifest last.  ``gated_refresh`` lands a date,
runs the staging suite, builds all ten models into folders of their own, runs
the mart suite, and only when both suites pass publishes the run and writes the
``ready_for_refresh`` marker last.  Publishing is one new file that names the
run; the views ``<database>.<table>`` look it up, so all ten tables change at
once.  A failed or interrupted run leaves that file and the markers exactly as
they were, and a rerun of the same date starts in new folders.  Only check verdicts (one row per suite) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caregrid.entities import ENTITIES
from caregrid.operators.checks import REPORT_SCHEMA, summarize, union_all, write_report
from caregrid.plans import quality
from caregrid.plans.warehouse import MODEL_TABLES, Warehouse
from caregrid.sources import lake
from caregrid.sources.paged import read_paged_entity

PHASES = ["land", "staging_checks", "build", "mart_checks", "publish", "marker"]
PUBLISHED_DATABASE = "marts"


def ingest_daily_snapshot(spark: SparkSession, lake_root: str, ingest_date: dt.date, overwrite: bool = False,
                          page_size: int = 500, run_time: dt.datetime | None = None,
                          **source_options: str) -> DataFrame:
    """Pull all eight entities for one date, write raw snapshots, then the manifest.

    A date exists once its manifest is written.  Until then a stopped ingest can
    simply be run again; afterwards another run needs ``overwrite``.  Returns
    the manifest as written (read back from its files).
    """
    if not overwrite and lake.committed_run(spark, lake_root, ingest_date):
        raise FileExistsError(f"{ingest_date} is already ingested")
    run_time = (run_time or dt.datetime.now(dt.timezone.utc)).replace(microsecond=0)
    run_id = lake.new_run_id()
    for e in ENTITIES:
        rows = read_paged_entity(spark, e.source, e.entity, page_size=page_size, **source_options)
        lake.write_raw_snapshot(rows, lake_root, e.source, e.entity, ingest_date, overwrite=True,
                                run_id=run_id, compression="gzip")
    manifest = lake.snapshot_manifest(spark, lake_root, ingest_date, run_time=run_time, run_id=run_id)
    target = lake.write_manifest(manifest, lake_root, ingest_date, run_id=run_id)
    from caregrid.entities import MANIFEST_SCHEMA
    return spark.read.schema(MANIFEST_SCHEMA).json(target)


def published_run(spark: SparkSession, lake_root: str) -> str | None:
    """Id of the newest published run, or None."""
    names = [n for n in lake.list_dirs(spark, f"{lake_root.rstrip('/')}/published") if n.startswith("run=")]
    return names[-1].removeprefix("run=") if names else None


def ready_markers(spark: SparkSession, lake_root: str) -> list[str]:
    return [n for n in lake.list_dirs(spark, f"{lake_root.rstrip('/')}/markers") if n.startswith("ready_for_refresh=")]


def check_marts(wh: Warehouse, run_dir: str) -> Row:
    """Run the mart suite on the stored fact, write its report and return the verdict."""
    suite = quality.mart_checks(wh.fct_encounters, wh.landed["encounters"], wh.dim_patient, wh.measured.get("fct_encounters"))
    return write_report(suite, f"{run_dir}/reports/mart_checks").first()


def publish(spark: SparkSession, lake_root: str, run_id: str, database: str = PUBLISHED_DATABASE) -> None:
    """Make the models of a run that passed its checks the ones that everybody reads.

    One small file records the switch.  The views in ``database`` always read
    the newest recorded run of this lake, so they need no change between runs
    and never show tables of two runs.  They are stated again each time, which
    completes a first publication that was stopped between two views.  Give each
    lake a database of its own; one that served another lake turns to this one.
    """
    lake.write_text_file(spark, f"{lake_root}/published/run={run_id}/published", run_id)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake_root}/{database}'")
    newest = f"(SELECT max(CAST(run AS STRING)) FROM text.`{lake_root}/published`)"
    for name in MODEL_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS "
                  f"SELECT * EXCEPT (run) FROM parquet.`{lake_root}/models/{name}` WHERE run = {newest}")


def mark_ready(spark: SparkSession, lake_root: str, run_id: str, ingest_date: dt.date) -> str:
    """Write the marker that dashboards wait for; return its name."""
    marker = f"ready_for_refresh={ingest_date.isoformat()}"
    lake.write_text_file(spark, f"{lake_root}/markers/{marker}/run={run_id}", run_id)
    return marker


def gated_refresh_items(spark: SparkSession, lake_root: str, ingest_date: dt.date,
                        hot_key_rows: int | None = 250_000, run_id: str | None = None,
                        database: str = PUBLISHED_DATABASE) -> DataFrame:
    """Run the gated daily refresh for one date; return what each phase did.

    One row per (phase, item): the landing tables and the models with their row
    counts, the check reports with their number of checks, and the marker.
    Items of phases behind a failed one are ``skipped`` and have no count.
    """
    root = lake_root.rstrip("/")
    run_id = run_id or lake.new_run_id()
    run_dir = f"{root}/runs/run={run_id}"
    done: dict[str, dict[str, tuple[int, str]]] = {}

    def result() -> DataFrame:
        items = {"land": [e.landing_name for e in ENTITIES], "staging_checks": ["report"], "build": MODEL_TABLES,
                 "mart_checks": ["report"], "publish": MODEL_TABLES,
                 "marker": [f"ready_for_refresh={ingest_date.isoformat()}"]}
        rows = [(phase, i + 1, item, *done.get(phase, {}).get(item, (None, "skipped")))
                for i, phase in enumerate(PHASES) for item in items[phase]]
        return spark.createDataFrame(rows, "phase string, phase_order int, item string, row_count bigint, status string")

    measured = lake.land_snapshot(spark, root, ingest_date, run_id=run_id)
    done["land"] = {e.landing_name: (measured[e.entity]["rows"], "pass") for e in ENTITIES}
    landed = lake.landed_tables(spark, root, run_id)
    staging = quality.staging_checks(landed, lake.read_manifest_history(spark, root), ingest_date, measured)
    verdict = write_report(staging, f"{run_dir}/reports/staging_checks").first()
    done["staging_checks"] = {"report": (verdict.total_checks, verdict.status)}
    if verdict.status != "pass":
        return result()

    wh = Warehouse(landed, hot_key_rows=hot_key_rows)
    models = wh.materialize(f"{root}/models", part=f"run={run_id}")
    done["build"] = {name: (wh.measured[name]["rows"], "pass") for name in models}
    verdict = check_marts(wh, run_dir)
    done["mart_checks"] = {"report": (verdict.total_checks, verdict.status)}
    if verdict.status != "pass":
        return result()

    publish(spark, root, run_id, database)
    done["publish"] = {name: (spark.table(f"{database}.{name}").count(), "pass") for name in MODEL_TABLES}
    done["marker"] = {mark_ready(spark, root, run_id, ingest_date): (1, "pass")}
    return result()


def gated_refresh(spark: SparkSession, lake_root: str, ingest_date: dt.date, hot_key_rows: int | None = 250_000,
                  run_id: str | None = None, database: str = PUBLISHED_DATABASE) -> DataFrame:
    """Run the gated daily refresh for one date; return (phase, phase_order, status)."""
    items = gated_refresh_items(spark, lake_root, ingest_date, hot_key_rows, run_id, database)
    return items.select("phase", "phase_order", "status").distinct()


def check_and_publish(spark: SparkSession, wh: Warehouse, lake_root: str, ingest_date: dt.date,
                      database: str = PUBLISHED_DATABASE) -> DataFrame:
    """Check the models of a warehouse and, only if they pass, publish them and write the ready marker.

    Returns the report's verdict row.  The tables that the suite reads are stored
    before it runs and the others only once it has passed.
    """
    root, run_id = lake_root.rstrip("/"), lake.new_run_id()
    checked = ["dim_patient", "fct_encounters"]
    wh.materialize(f"{root}/models", checked, f"run={run_id}")
    verdict = check_marts(wh, f"{root}/runs/run={run_id}")
    if verdict.status == "pass":
        wh.materialize(f"{root}/models", [name for name in MODEL_TABLES if name not in checked], f"run={run_id}")
        publish(spark, root, run_id, database)
        mark_ready(spark, root, run_id, ingest_date)
    return spark.createDataFrame([verdict], REPORT_SCHEMA)


def read_published(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The ten published model tables of the newest published run."""
    run = published_run(spark, lake_root)
    if run is None:
        return {}
    return {n: spark.read.parquet(f"{lake_root.rstrip('/')}/models/{n}/run={run}") for n in MODEL_TABLES}


def run_summary(landed: Mapping[str, DataFrame], manifest: DataFrame, ingest_date: dt.date,
                hot_key_rows: int | None = 250_000) -> DataFrame:
    """Landed counts per entity, manifest entries and each check phase's verdict."""
    counts = union_all([landed[e.entity].agg(F.count(F.lit(1)).alias("value"))
                        .select(F.lit(e.landing_name).alias("item"), "value",
                                F.lit(None).cast("string").alias("verdict"))
                        for e in ENTITIES])
    entries = manifest.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("manifest_entries").alias("item"), "value", F.lit(None).cast("string").alias("verdict"))
    staging = summarize(quality.staging_checks(landed, manifest, ingest_date))
    wh = Warehouse(landed, hot_key_rows=hot_key_rows)
    marts_suite = summarize(quality.mart_checks(wh.fct_encounters, landed["encounters"], wh.dim_patient))

    def phase(df: DataFrame, item: str) -> DataFrame:
        return df.select(F.lit(item).alias("item"), F.col("failed_error_checks").alias("value"),
                         F.col("status").alias("verdict"))

    return union_all([counts, entries, phase(staging, "staging_checks"), phase(marts_suite, "mart_checks")]) \
        .select("item", F.col("value").cast("bigint"), "verdict")
