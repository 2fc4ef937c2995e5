"""Facts: claim roll-up, encounter fact and referral fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import minute_boundaries, surrogate_key, to_money
from caregrid.functions.keys import pack_keys, unpacked_key
from caregrid.operators.joins import broadcast_if_small, hot_keys, lookup_join
from caregrid.operators.temporal import point_in_time_join
from caregrid.plans import dimensions as _dimensions  # registers the dimension SQL texts
from caregrid.plans.sqltext import register, with_models

ROLLUP_COLUMNS = ["encounter_id", "patient_id", "payer_id", "billed_amount", "allowed_amount",
                  "reimbursement_amount", "claim_status", "source_claim_count"]


def claim_rollup_aggregates() -> list:
    """Aggregates of the claim roll-up, shared by the batch and streaming forms.

    Strings take the maximum under binary (code-point) order, so a denied plus
    a paid claim rolls up to ``paid``; amounts sum the non-null values.
    """
    return [
        F.max("patient_id").alias("patient_id"),
        F.max("payer_id").alias("payer_id"),
        to_money(F.sum("billed_amount")).alias("billed_amount"),
        to_money(F.sum("allowed_amount")).alias("allowed_amount"),
        to_money(F.sum("reimbursement_amount")).alias("reimbursement_amount"),
        F.max("claim_status").alias("claim_status"),
        F.count(F.lit(1)).alias("source_claim_count"),
    ]


def fact_claim_rollup(stg_claims: DataFrame) -> DataFrame:
    """The roll-up columns the encounter fact uses: amounts, status and count.

    The result ends in its aggregate, so the planner knows it has one row per
    group and drops the claims altogether from queries that use none of them.
    """
    return stg_claims.groupBy("encounter_id").agg(
        to_money(F.sum("billed_amount")).alias("billed_amount"),
        to_money(F.sum("allowed_amount")).alias("allowed_amount"),
        to_money(F.sum("reimbursement_amount")).alias("reimbursement_amount"),
        F.max("claim_status").alias("claim_status"),
        F.count(F.lit(1)).alias("source_claim_count"))


def int_claims_by_encounter(stg_claims: DataFrame) -> DataFrame:
    """One row per encounter id (null ids form one row) so the fact cannot fan out.

    All aggregates are decomposable, so each task pre-aggregates its claims
    before the shuffle; a hot encounter id costs one partial row per task.
    """
    return stg_claims.groupBy("encounter_id").agg(*claim_rollup_aggregates()).select(*ROLLUP_COLUMNS)


def encounter_measures(joined: DataFrame, c_prefix: str = "c") -> list:
    """Fact formulas over an encounter row and its (optional) claim roll-up."""
    base = F.col("e.base_encounter_cost")
    cb, ca, cr = (F.col(f"{c_prefix}.billed_amount"), F.col(f"{c_prefix}.allowed_amount"),
                  F.col(f"{c_prefix}.reimbursement_amount"))
    zero = F.lit(0).cast("decimal(18,2)")
    minutes = F.when(F.col("e.encounter_status") == "completed",
                     F.greatest(F.lit(0), F.coalesce(minute_boundaries("e.start_ts", "e.end_ts"), F.lit(0))))
    return [
        minutes.otherwise(F.lit(0)).cast("int").alias("actual_duration_minutes"),
        to_money(F.coalesce(cb, base, zero)).alias("billed_amount"),
        to_money(F.coalesce(ca, zero)).alias("allowed_amount"),
        to_money(F.coalesce(cr, zero)).alias("reimbursement_amount"),
        to_money(F.greatest(zero, F.coalesce(ca, base, zero) - F.coalesce(cr, zero))).alias("outstanding_amount"),
        F.coalesce(F.col(f"{c_prefix}.claim_status"), F.lit("not_submitted")).alias("claim_status"),
        F.coalesce(F.col(f"{c_prefix}.source_claim_count"), F.lit(0)).cast("bigint").alias("source_claim_count"),
    ]


FCT_ENCOUNTER_COLUMNS = ["encounter_key", "encounter_id", "patient_key", "provider_key", "clinic_key",
                         "payer_key", "encounter_date_key", "start_ts", "end_ts", "session_type",
                         "encounter_status", "scheduled_duration_minutes", "actual_duration_minutes",
                         "billed_amount", "allowed_amount", "reimbursement_amount", "outstanding_amount",
                         "claim_status", "source_claim_count"]


def encounter_base(stg_encounters: DataFrame, dim_patient: DataFrame, dim_provider: DataFrame,
                   dim_clinic: DataFrame, dim_payer: DataFrame, hot_key_rows: int | None = 250_000,
                   salts: int | None = None, context: tuple[str, ...] = ()) -> DataFrame:
    """Encounters matched to their patient version, provider, clinic and payer (no claims yet).

    Join strategy: the patient version lookup is a shuffled as-of join with
    hot patients salted (the shared walk-in record carries a tenth of all
    visits), and so are providers with very many visits, such as the unknown
    one; clinic and payer are fixed reference lists broadcast after a size
    check.  All joins are inner: unmatched encounters drop and
    overlapping versions multiply, as the fact's grain checks then report.
    ``context`` names attributes to carry over from the patient version matched.
    """
    enc = stg_encounters.withColumn("encounter_date_key", F.col("start_ts").cast("date"))
    pv = dim_patient.select("patient_id", "patient_key", "effective_from", "effective_to", *context)
    with_patient = point_in_time_join(enc, pv, "patient_id", "encounter_date_key",
                                      hot_key_rows=hot_key_rows, salts=salts, salt_by=["encounter_id"])
    with_provider = lookup_join(with_patient, dim_provider.select("provider_id", "provider_key"), "provider_id",
                                "inner", hot=hot_keys(stg_encounters, "provider_id", hot_key_rows) if hot_key_rows else None,
                                salts=salts, salt_by=["encounter_id"])
    clin = broadcast_if_small(dim_clinic.select(F.col("clinic_id").alias("_clin_id"), "clinic_key"),
                              checked=dim_clinic)
    pay = broadcast_if_small(dim_payer.select(F.col("payer_id").alias("_pay_id"), "payer_key"), checked=dim_payer)
    return (with_provider
            .join(clin, F.col("clinic_id") == F.col("_clin_id"))
            .join(pay, F.col("payer_id") == F.col("_pay_id"))
            .select("encounter_id", "patient_key", "provider_key", "clinic_key", "payer_key",
                    "encounter_date_key", "start_ts", "end_ts", "session_type", "encounter_status",
                    "scheduled_duration_minutes", "base_encounter_cost", *context))


def attach_claims(base: DataFrame, claims_rollup: DataFrame, context: tuple[str, ...] = ()) -> DataFrame:
    """Left-join the claim roll-up on encounter id and apply the fact formulas.

    ``context`` names further columns of ``base`` to keep behind those of the fact.
    """
    joined = pack_keys(base).alias("e").join(claims_rollup.alias("c"), F.col("e.encounter_id") == F.col("c.encounter_id"), "left")
    return joined.select(
        surrogate_key(F.col("e.encounter_id")).alias("encounter_key"),
        F.col("e.encounter_id"), *[unpacked_key(f"e.{k}").alias(k) for k in ("patient_key", "provider_key", "clinic_key", "payer_key")],
        "e.encounter_date_key", "e.start_ts", "e.end_ts", "e.session_type", "e.encounter_status",
        "e.scheduled_duration_minutes", *encounter_measures(joined), *[F.col(f"e.{c}") for c in context])


def fct_referrals(stg_referrals: DataFrame, dim_patient: DataFrame, dim_clinic: DataFrame,
                  hot_key_rows: int | None = 250_000, salts: int | None = None,
                  context: tuple[str, ...] = ()) -> DataFrame:
    """Referral fact: patient version on the referral date and the referral's clinic.

    Stage flags follow the timestamps, whatever the status text says.  ``context``
    names attributes to carry over from the patient version matched.
    """
    pv = dim_patient.select("patient_id", "patient_key", "effective_from", "effective_to", *context)
    with_patient = point_in_time_join(stg_referrals, pv, "patient_id", "referral_date",
                                      hot_key_rows=hot_key_rows, salts=salts, salt_by=["referral_id"])
    clin = broadcast_if_small(dim_clinic.select(F.col("clinic_id").alias("_clin_id"), "clinic_key"), checked=dim_clinic)
    return (with_patient.join(clin, F.col("clinic_id") == F.col("_clin_id"))
            .select(surrogate_key("referral_id").alias("referral_key"), "referral_id", "patient_key",
                    "clinic_key", F.col("referral_date").alias("referral_date_key"), "source_channel",
                    "referral_status", "intake_scheduled_at", "converted_at",
                    F.col("intake_scheduled_at").isNotNull().cast("int").alias("intake_scheduled_flag"),
                    F.col("converted_at").isNotNull().cast("int").alias("converted_flag"), *context))


# SQL text of the claim roll-up and the facts (second-engine restatement used by the tests).
register("int_claims_by_encounter", """
SELECT encounter_id, max(patient_id) AS patient_id, max(payer_id) AS payer_id,
       CAST(sum(billed_amount) AS DECIMAL(18,2)) AS billed_amount,
       CAST(sum(allowed_amount) AS DECIMAL(18,2)) AS allowed_amount,
       CAST(sum(reimbursement_amount) AS DECIMAL(18,2)) AS reimbursement_amount,
       max(claim_status) AS claim_status, CAST(count(*) AS BIGINT) AS source_claim_count
FROM stg_claims GROUP BY encounter_id""", ["stg_claims"])
register("fct_encounters", """
SELECT md5(e.encounter_id) AS encounter_key, e.encounter_id, p.patient_key, pr.provider_key, cl.clinic_key,
       py.payer_key, CAST(e.start_ts AS DATE) AS encounter_date_key, e.start_ts, e.end_ts, e.session_type,
       e.encounter_status, e.scheduled_duration_minutes,
       CAST(CASE WHEN e.encounter_status = 'completed'
                 THEN greatest(0, coalesce(date_diff('minute', e.start_ts, e.end_ts), 0)) ELSE 0 END AS INTEGER)
           AS actual_duration_minutes,
       CAST(coalesce(c.billed_amount, e.base_encounter_cost, 0) AS DECIMAL(18,2)) AS billed_amount,
       CAST(coalesce(c.allowed_amount, 0) AS DECIMAL(18,2)) AS allowed_amount,
       CAST(coalesce(c.reimbursement_amount, 0) AS DECIMAL(18,2)) AS reimbursement_amount,
       CAST(greatest(0, coalesce(c.allowed_amount, e.base_encounter_cost, 0) - coalesce(c.reimbursement_amount, 0))
            AS DECIMAL(18,2)) AS outstanding_amount,
       coalesce(c.claim_status, 'not_submitted') AS claim_status,
       CAST(coalesce(c.source_claim_count, 0) AS BIGINT) AS source_claim_count
FROM stg_encounters e
JOIN dim_patient p ON e.patient_id = p.patient_id AND p.effective_from <= CAST(e.start_ts AS DATE)
     AND CAST(e.start_ts AS DATE) < coalesce(p.effective_to, DATE '9999-12-31')
JOIN dim_provider pr ON e.provider_id = pr.provider_id
JOIN dim_clinic_location cl ON e.clinic_id = cl.clinic_id
JOIN dim_payer py ON e.payer_id = py.payer_id
LEFT JOIN int_claims_by_encounter c ON e.encounter_id = c.encounter_id""",
         ["stg_encounters", "dim_patient", "dim_provider", "dim_clinic_location", "dim_payer",
          "int_claims_by_encounter"])
register("fct_referrals", """
SELECT md5(r.referral_id) AS referral_key, r.referral_id, p.patient_key, cl.clinic_key,
       r.referral_date AS referral_date_key, r.source_channel, r.referral_status, r.intake_scheduled_at,
       r.converted_at, CAST(r.intake_scheduled_at IS NOT NULL AS INTEGER) AS intake_scheduled_flag,
       CAST(r.converted_at IS NOT NULL AS INTEGER) AS converted_flag
FROM stg_referrals r
JOIN dim_patient p ON r.patient_id = p.patient_id AND p.effective_from <= r.referral_date
     AND r.referral_date < coalesce(p.effective_to, DATE '9999-12-31')
JOIN dim_clinic_location cl ON r.clinic_id = cl.clinic_id""", ["stg_referrals", "dim_patient",
                                                                "dim_clinic_location"])

INT_CLAIMS_BY_ENCOUNTER_SQL = with_models("SELECT * FROM int_claims_by_encounter", "int_claims_by_encounter")
FCT_ENCOUNTERS_SQL = with_models("SELECT * FROM fct_encounters", "fct_encounters")
FCT_REFERRALS_SQL = with_models("SELECT * FROM fct_referrals", "fct_referrals")
