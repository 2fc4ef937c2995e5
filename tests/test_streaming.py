"""Streaming roll-ups equal their batch forms, across batch splits and a restart."""

import os

from pyspark.sql import functions as F

from builders import T, frame
from caregrid.plans.facts import int_claims_by_encounter
from caregrid.plans.staging import stg_claims
from caregrid.streaming import claims_rollup, clinic_day_counts
from caregrid.streaming.clinic_day_counts import clinic_day_counts_stream


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _two_waves(spark, df, scratch, start, compact=None):
    src, ckpt, out = (os.path.join(scratch, p) for p in ("src", "ckpt", "out"))
    wave = F.pmod(F.xxhash64(*df.columns), F.lit(2))
    df.where(wave == 0).repartition(4).write.parquet(src)
    q = start(spark, src, ckpt, out, max_files_per_trigger=2)
    q.processAllAvailable()
    q.stop()
    if compact:
        assert compact(spark, out) is not None  # later batches must still update compacted keys
    df.where(wave == 1).repartition(3).write.mode("append").parquet(src)
    q = start(spark, src, ckpt, out, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    q = start(spark, src, ckpt, out)  # a restart with nothing new changes nothing
    q.processAllAvailable()
    q.stop()
    return out


def test_claims_rollup_stream_equals_batch(spark, scratch, odd_dir):
    claims = spark.read.parquet(f"{odd_dir}/claims.parquet")
    out = _two_waves(spark, claims, scratch, claims_rollup.start_claims_rollup, claims_rollup.compact_claims_rollup)
    assert _same_rows(claims_rollup.current_claims_rollup(spark, out), int_claims_by_encounter(stg_claims(claims)))


def test_clinic_day_counts_drop_exact_repeats(spark, scratch, odd_dir):
    enc = spark.read.parquet(f"{odd_dir}/encounters.parquet")
    out = _two_waves(spark, enc, scratch, clinic_day_counts.start_clinic_day_counts,
                     clinic_day_counts.compact_clinic_day_counts)
    expected = (enc.distinct().groupBy("clinic_id", F.col("start_ts").cast("date").alias("day"), "status")
                .agg(F.count(F.lit(1)).alias("encounters")))
    assert _same_rows(clinic_day_counts.current_clinic_day_counts(spark, out), expected)


def test_visits_a_microsecond_apart_are_two(spark):
    row = lambda us: ("ENC-1", "PAT-1", "PRV-01", "CLN-001", "PAY-001", T(2026, 2, 1, 9, 0, 0, us), None, 30, "x", "completed", None)
    visits = frame(spark, "encounters", [row(1), row(2), row(2)])
    assert [r.encounters for r in clinic_day_counts_stream(visits).collect()] == [2]


def test_repeats_are_recognised_by_32_bytes(spark):
    from builders import clean_tables
    from caregrid.streaming.clinic_day_counts import clinic_day_counts_stream
    counts = clinic_day_counts_stream(clean_tables(spark)["encounters"])
    assert "unhex(sha2(" in counts._jdf.queryExecution().optimizedPlan().toString()
