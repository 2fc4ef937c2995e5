"""Approximate aggregates for dashboards over very large encounter volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import minute_boundaries, month_start

SKETCH_BITS = 16  # exact for some thousands of values, then about 0.4% standard error


def approx_distinct_patients_clinic_month(stg_encounters: DataFrame) -> DataFrame:
    """Estimated distinct patients per clinic and month.

    One mergeable HyperLogLog sketch per group, so a huge group costs one small
    sketch per task.  A sketch lists the hashes of its first few thousand
    patients as they are, so the count of a small group is exact.
    """
    e = (stg_encounters.where(F.col("clinic_id").isNotNull() & F.col("patient_id").isNotNull())
         .select("clinic_id", month_start("start_ts").alias("month_start"), "patient_id"))
    patients = F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS)))
    return e.groupBy("clinic_id", "month_start").agg(patients.cast("double").alias("distinct_patients"))


def approx_duration_quantiles(stg_encounters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed visit minutes per session type.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most 1/``accuracy`` of the group size.
    """
    done = stg_encounters.where((F.col("encounter_status") == "completed") & F.col("start_ts").isNotNull()
                                & F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("start_ts")))
    q = (done.select("session_type", minute_boundaries("start_ts", "end_ts").alias("minutes"))
         .groupBy("session_type")
         .agg(F.count(F.lit(1)).alias("n_completed"),
              F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q")))
    return q.select("session_type", F.col("n_completed").cast("bigint"),
                    F.col("_q")[0].cast("bigint").alias("median_minutes"),
                    F.col("_q")[1].cast("bigint").alias("p90_minutes"))
