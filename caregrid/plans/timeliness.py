"""How fast work moves: claim submission and payment lags, referral stage durations.

Late claims are what restate earlier months; slow intakes are where the
referral funnel leaks.  Both reports use mergeable quantile summaries
(``percentile_approx``), so even a group holding a third of all rows is
summarised per task and merged, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.operators.joins import lookup_join

QUANTILE_ACCURACY = 10_000
LATE_SUBMISSION_DAYS = 90


def _quantiles(col: F.Column, name: str) -> list[F.Column]:
    q = F.percentile_approx(col, [0.5, 0.9], QUANTILE_ACCURACY)
    return [q.alias(f"_{name}")]


def _split(name: str) -> list[F.Column]:
    return [F.col(f"_{name}")[0].cast("int").alias(f"median_{name}"),
            F.col(f"_{name}")[1].cast("int").alias(f"p90_{name}")]


def claim_submission_lag(stg_claims: DataFrame, stg_encounters: DataFrame) -> DataFrame:
    """Per claim payer: claims, days from visit to submission and from submission to payment.

    The visit day of an encounter id is its earliest start (repeated encounter
    rows must not multiply claims), reduced before the join.  Claims of
    unknown encounters count in ``claims`` but have no visit lag; payment lag
    uses paid claims whose payment is not before submission.
    """
    visits = (stg_encounters.where(F.col("encounter_id").isNotNull())
              .groupBy("encounter_id").agg(F.min(F.col("start_ts").cast("date")).alias("_visit_day")))
    c = lookup_join(stg_claims, visits, "encounter_id", "left", salt_by=["claim_id"])
    sub_day = F.col("submitted_at").cast("date")
    submit_days = F.datediff(sub_day, F.col("_visit_day"))
    pay_days = F.when(F.col("paid_at") >= F.col("submitted_at"),
                      F.datediff(F.col("paid_at").cast("date"), sub_day))
    out = c.groupBy("payer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(submit_days).alias("claims_with_visit"),
        F.count_if(submit_days > LATE_SUBMISSION_DAYS).alias("late_submissions"),
        *_quantiles(submit_days, "submit_days"),
        *_quantiles(pay_days, "pay_days"))
    return out.select("payer_id", F.col("claims").cast("bigint"), F.col("claims_with_visit").cast("bigint"),
                      F.col("late_submissions").cast("bigint"), *_split("submit_days"), *_split("pay_days"))


def referral_stage_durations(stg_referrals: DataFrame) -> DataFrame:
    """Per clinic and channel (exact text): referrals, intakes, conversions and stage durations in days.

    Referral-to-intake counts intakes on or after the referral date;
    intake-to-conversion counts conversions on or after the intake.
    Stage timestamps that contradict each other are left out of the durations,
    not corrected.
    """
    intake_day = F.col("intake_scheduled_at").cast("date")
    to_intake = F.when(intake_day >= F.col("referral_date"), F.datediff(intake_day, F.col("referral_date")))
    to_convert = F.when(F.col("converted_at") >= F.col("intake_scheduled_at"),
                        F.datediff(F.col("converted_at").cast("date"), intake_day))
    out = stg_referrals.groupBy("clinic_id", "source_channel").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.count("intake_scheduled_at").alias("intakes"),
        F.count("converted_at").alias("conversions"),
        *_quantiles(to_intake, "days_to_intake"),
        *_quantiles(to_convert, "days_intake_to_conversion"))
    return out.select("clinic_id", "source_channel", F.col("referrals").cast("bigint"),
                      F.col("intakes").cast("bigint"), F.col("conversions").cast("bigint"),
                      *_split("days_to_intake"), *_split("days_intake_to_conversion"))
