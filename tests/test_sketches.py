"""Approximate aggregates against brute-force exact answers."""

import pytest
from pyspark.sql import functions as F

from caregrid.plans import sketches
from caregrid.plans.staging import stg_encounters


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_bounds(spark, data_root, folder):
    enc = stg_encounters(spark.read.parquet(f"{data_root}/{folder}/encounters.parquet"))
    got = {(r.clinic_id, r.month_start): r.distinct_patients
           for r in sketches.approx_distinct_patients_clinic_month(enc).collect()}
    exact = {(r.clinic_id, r.m): r.n for r in
             enc.where(F.col("clinic_id").isNotNull() & F.col("patient_id").isNotNull())
             .groupBy("clinic_id", F.trunc(F.col("start_ts").cast("date"), "month").alias("m"))
             .agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_distinct_patients_large_group_is_close(spark):
    # One made-up clinic-month with 5,000 distinct patients, each seen twice.
    df = spark.range(10_000).select(F.lit("CLN-1").alias("clinic_id"), (F.col("id") % 5000).cast("string")
                                    .alias("patient_id"), F.lit("2026-01-05 10:00:00").cast("timestamp_ntz")
                                    .alias("start_ts"))
    r = sketches.approx_distinct_patients_clinic_month(df).collect()[0]
    assert abs(r.distinct_patients - 5000) <= 250


def test_duration_quantiles_rank_error(spark, sf001):
    enc = stg_encounters(spark.read.parquet(f"{sf001}/encounters.parquet"))
    got = {r.session_type: r for r in sketches.approx_duration_quantiles(enc).collect()}
    done = enc.where((F.col("encounter_status") == "completed") & F.col("end_ts").isNotNull()
                     & F.col("start_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
    mins = done.select("session_type", F.timestamp_diff("MINUTE", F.date_trunc("minute", "start_ts"),
                                                        F.date_trunc("minute", "end_ts")).alias("m")).collect()
    groups = {}
    for r in mins:
        groups.setdefault(r.session_type, []).append(r.m)
    for st, values in groups.items():
        values.sort()
        n = len(values)
        assert got[st].n_completed == n
        for q, v in ((0.5, got[st].median_minutes), (0.9, got[st].p90_minutes)):
            lo = max(0, int((q - 0.01) * n) - 1)
            hi = min(n - 1, int((q + 0.01) * n) + 1)
            assert values[lo] <= v <= values[hi]
