"""Monthly marts over the facts.

Only groups that have facts appear; no calendar is joined to fill months.
The dimension attributes come from the small clinic/payer dimensions joined
after the fact has been reduced, so the join runs on mart-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import month_start, rounded, rounded_ratio, to_total_money
from caregrid.operators.joins import broadcast_if_small
from caregrid.plans import facts as _facts  # registers the fact SQL texts
from caregrid.plans.sqltext import register, with_models


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def mart_clinic_utilization_monthly(fct: DataFrame, dim_clinic: DataFrame) -> DataFrame:
    """Per month and clinic: scheduled (all statuses), completed and no-show visits, scheduled and
    completed hours (2 decimals) and the no-show rate (4 decimals).  Status text must match exactly."""
    status = F.col("encounter_status")
    per_clinic = (fct.groupBy(month_start("encounter_date_key").alias("month_start"), "clinic_key")
                  .agg(F.count(F.lit(1)).alias("scheduled_encounters"),
                       _count_if(status == "completed").alias("completed_encounters"),
                       _count_if(status == "no_show").alias("no_show_encounters"),
                       F.sum("scheduled_duration_minutes").alias("_sched_min"),
                       F.sum("actual_duration_minutes").alias("_done_min")))
    clin = broadcast_if_small(dim_clinic.select("clinic_key", "clinic_name", "state"), checked=dim_clinic)
    return (per_clinic.join(clin, "clinic_key")
            .select("month_start", "clinic_key", "clinic_name", "state", "scheduled_encounters",
                    "completed_encounters", "no_show_encounters",
                    rounded(F.col("_sched_min") / F.lit(60.0), 2).alias("scheduled_hours"),
                    rounded(F.col("_done_min") / F.lit(60.0), 2).alias("completed_care_hours"),
                    rounded_ratio(F.col("no_show_encounters"), F.col("scheduled_encounters"), 4)
                    .alias("no_show_rate")))


def mart_payer_financials_monthly(fct: DataFrame, dim_payer: DataFrame) -> DataFrame:
    """Per encounter month and payer: visits, exact money sums and the denial rate, which counts
    encounters (not claims) whose rolled-up status is 'denied' among those with any claim."""
    per_payer = payer_month_totals(fct)
    pay = broadcast_if_small(dim_payer.select("payer_key", "payer_name", "payer_type"), checked=dim_payer)
    return (per_payer.join(pay, "payer_key")
            .select("month_start", "payer_key", "payer_name", "payer_type", "encounter_count",
                    "billed_amount", "allowed_amount", "reimbursement_amount", "outstanding_amount",
                    "denial_rate"))


def payer_month_totals(fct: DataFrame) -> DataFrame:
    """Encounters, exact money sums and the rounded denial rate per month and payer."""
    cs = F.col("claim_status")
    return (fct.groupBy(month_start("encounter_date_key").alias("month_start"), "payer_key")
            .agg(F.count(F.lit(1)).alias("encounter_count"),
                 *[to_total_money(F.sum(m)).alias(m) for m in
                   ("billed_amount", "allowed_amount", "reimbursement_amount", "outstanding_amount")],
                 _count_if(cs == "denied").alias("_denied"),
                 _count_if(cs != "not_submitted").alias("_submitted"))
            .withColumn("denial_rate", rounded_ratio(F.col("_denied"), F.col("_submitted"), 4))
            .drop("_denied", "_submitted"))


def mart_referral_funnel_monthly(fct_referrals: DataFrame, dim_clinic: DataFrame) -> DataFrame:
    """Per referral month, clinic and channel (exact text): referrals, intakes, conversions (counted in
    the referral's month) and the conversion rate (4 decimals)."""
    per = (fct_referrals.groupBy(month_start("referral_date_key").alias("month_start"), "clinic_key",
                                 "source_channel")
           .agg(F.count(F.lit(1)).alias("referrals"),
                F.sum("intake_scheduled_flag").cast("bigint").alias("intake_scheduled"),
                F.sum("converted_flag").cast("bigint").alias("converted")))
    clin = broadcast_if_small(dim_clinic.select("clinic_key", "clinic_name"), checked=dim_clinic)
    return (per.join(clin, "clinic_key")
            .select("month_start", "clinic_key", "clinic_name", "source_channel", "referrals",
                    "intake_scheduled", "converted",
                    rounded_ratio(F.col("converted"), F.col("referrals"), 4).alias("conversion_rate")))


# SQL text of the marts (second-engine restatement used by the tests).
register("mart_clinic_utilization_monthly", """
SELECT CAST(date_trunc('month', f.encounter_date_key) AS DATE) AS month_start, f.clinic_key, d.clinic_name, d.state,
       CAST(count(*) AS BIGINT) AS scheduled_encounters,
       CAST(count(*) FILTER (WHERE f.encounter_status = 'completed') AS BIGINT) AS completed_encounters,
       CAST(count(*) FILTER (WHERE f.encounter_status = 'no_show') AS BIGINT) AS no_show_encounters,
       round(sum(f.scheduled_duration_minutes) / 60.0, 2)::DOUBLE AS scheduled_hours,
       round(sum(f.actual_duration_minutes) / 60.0, 2)::DOUBLE AS completed_care_hours,
       round(CAST(count(*) FILTER (WHERE f.encounter_status = 'no_show') AS DOUBLE) / count(*), 4) AS no_show_rate
FROM fct_encounters f JOIN dim_clinic_location d ON f.clinic_key = d.clinic_key
GROUP BY 1, 2, 3, 4""", ["fct_encounters", "dim_clinic_location"])
register("mart_payer_financials_monthly", """
SELECT CAST(date_trunc('month', f.encounter_date_key) AS DATE) AS month_start, f.payer_key, d.payer_name,
       d.payer_type, CAST(count(*) AS BIGINT) AS encounter_count,
       CAST(sum(f.billed_amount) AS DECIMAL(38,2)) AS billed_amount,
       CAST(sum(f.allowed_amount) AS DECIMAL(38,2)) AS allowed_amount,
       CAST(sum(f.reimbursement_amount) AS DECIMAL(38,2)) AS reimbursement_amount,
       CAST(sum(f.outstanding_amount) AS DECIMAL(38,2)) AS outstanding_amount,
       round(CAST(count(*) FILTER (WHERE f.claim_status = 'denied') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE f.claim_status <> 'not_submitted'), 0), 4) AS denial_rate
FROM fct_encounters f JOIN dim_payer d ON f.payer_key = d.payer_key
GROUP BY 1, 2, 3, 4""", ["fct_encounters", "dim_payer"])
register("mart_referral_funnel_monthly", """
SELECT CAST(date_trunc('month', f.referral_date_key) AS DATE) AS month_start, f.clinic_key, d.clinic_name,
       f.source_channel, CAST(count(*) AS BIGINT) AS referrals,
       CAST(sum(f.intake_scheduled_flag) AS BIGINT) AS intake_scheduled,
       CAST(sum(f.converted_flag) AS BIGINT) AS converted,
       round(CAST(sum(f.converted_flag) AS DOUBLE) / count(*), 4) AS conversion_rate
FROM fct_referrals f JOIN dim_clinic_location d ON f.clinic_key = d.clinic_key
GROUP BY 1, 2, 3, 4""", ["fct_referrals", "dim_clinic_location"])

MART_CLINIC_UTILIZATION_MONTHLY_SQL = with_models("SELECT * FROM mart_clinic_utilization_monthly",
                                                  "mart_clinic_utilization_monthly")
MART_PAYER_FINANCIALS_MONTHLY_SQL = with_models("SELECT * FROM mart_payer_financials_monthly",
                                                "mart_payer_financials_monthly")
MART_REFERRAL_FUNNEL_MONTHLY_SQL = with_models("SELECT * FROM mart_referral_funnel_monthly",
                                               "mart_referral_funnel_monthly")
