"""Patient profile history over time: as-of views, strict lookups and the
change-feed merge that keeps the type-2 history gap-free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions import surrogate_key
from caregrid.operators.scd2 import apply_changes
from caregrid.operators.temporal import count_matching_versions, point_in_time_join, valid_on
from caregrid.plans import dimensions as _dimensions  # registers the dimension SQL texts
from caregrid.plans.sqltext import with_models
from caregrid.session import run_folder
from caregrid.sources.tables import write_table

PROFILE_ATTRS = ["city", "state", "preferred_language", "payer_id"]


def patient_profile_as_of(dim_patient: DataFrame, as_of: dt.date) -> DataFrame:
    """Versions valid on ``as_of`` with the number of such versions per patient.

    ``is_current`` plays no part; a gap gives no row, an overlap or a repeated
    row shows as ``matching_versions`` above 1.
    """
    valid = dim_patient.where(valid_on(F.lit(as_of), F.col("effective_from"), F.col("effective_to")))
    return valid.select("patient_key", "patient_id", *PROFILE_ATTRS, "effective_from", "effective_to",
                        F.count(F.lit(1)).over(Window.partitionBy("patient_id")).alias("matching_versions"))


def as_of_profile_violations(stg_encounters: DataFrame, stg_history: DataFrame,
                             hot_key_rows: int | None = 250_000) -> DataFrame:
    """Encounters whose day is covered by no profile version or by more than one.

    A strict as-of lookup reported as data instead of failing on the first
    gap: each distinct (encounter, patient, day) with its number of matching
    versions, kept when that number is not exactly one.
    """
    enc = stg_encounters.select("encounter_id", "patient_id",
                                F.col("start_ts").cast("date").alias("encounter_date"))
    counted = count_matching_versions(enc, stg_history, "patient_id", "encounter_date",
                                      group_cols=["encounter_id", "patient_id", "encounter_date"],
                                      hot_key_rows=hot_key_rows)
    return counted.where(F.col("matching_versions") != 1)


def require_single_version(stg_encounters: DataFrame, stg_history: DataFrame,
                           hot_key_rows: int | None = 250_000) -> DataFrame:
    """Strict as-of lookup that fails the job on the first gap or overlap.

    Returns the violations frame wrapped so that evaluating it raises an error
    naming an offending encounter; an empty result means every encounter day
    is covered by exactly one version.
    """
    bad = as_of_profile_violations(stg_encounters, stg_history, hot_key_rows)
    return bad.select(F.raise_error(F.concat(
        F.lit("profile lookup is not exactly one version for encounter "), F.coalesce("encounter_id", F.lit("?")),
        F.lit(" ("), F.col("matching_versions").cast("string"), F.lit(" versions)"))).alias("error"))


def scd2_apply_changes(stg_history: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Merge the profile change feed into the history (see ``apply_changes``).

    Repeated feed rows (same ``change_id``) count once; same-day changes are
    settled by ``sequence_no``, then ``received_at``, then ``change_id``; history
    rows starting on the same day by ``effective_to`` (open last), then the
    attributes.
    """
    feed = change_feed.dropDuplicates(["change_id"])
    out = apply_changes(
        stg_history, feed, "patient_id", PROFILE_ATTRS, change_day="change_date",
        change_order=[F.col("sequence_no"), F.col("received_at"), F.col("change_id")],
        history_order=[(F.col("effective_to"), True), (F.col("payer_id"), False), (F.col("state"), False),
                       (F.col("city"), False), (F.col("preferred_language"), False)])
    return out.select("patient_id", *PROFILE_ATTRS, "effective_from", "effective_to", "is_current")


def visits_restated_by_profile_changes(stg_encounters: DataFrame, stg_history: DataFrame, change_feed: DataFrame,
                                       hot_key_rows: int | None = 250_000) -> DataFrame:
    """Visits whose patient profile at the time of care differs once late changes are applied.

    A visit is a distinct (encounter, patient, day).  It is listed with its
    version in the merged history, unless exactly one profile was valid before
    and it is the same one.  ``previous_profiles`` counts the different profiles
    valid before: 0 in a gap, more than 1 where versions contradict each other.
    The histories are compared first (see :func:`restated_periods`), so a visit
    travels once, to the one period that its day falls into.
    """
    periods = restated_periods(stg_history, change_feed)
    visits = (stg_encounters.where(F.col("patient_id").isNotNull())
              .select("encounter_id", "patient_id", F.col("start_ts").cast("date").alias("encounter_date")))
    return (point_in_time_join(visits, periods, "patient_id", "encounter_date", "since", "until", hot_key_rows=hot_key_rows,
                               salt_by=["encounter_id"], long_history=100)
            .select("encounter_id", "patient_id", "encounter_date",
                    surrogate_key("patient_id", F.date_format("effective_from", "yyyy-MM-dd")).alias("patient_key"),
                    *PROFILE_ATTRS, "previous_profiles").distinct())


def restated_periods(stg_history: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Periods of each patient, ``since`` up to ``until``, in which late changes alter the profile.

    Profiles change only on days when a version of either history starts or
    ends, so both are looked up on those days alone.  Periods do not overlap;
    each has the merged history's version and ``previous_profiles``.
    """
    spark, profile = stg_history.sparkSession, F.struct(*PROFILE_ATTRS)
    nothing = F.lit(None).cast(profile_type(stg_history))
    before = stg_history.select("patient_id", "effective_from", "effective_to", profile.alias("_old"), nothing.alias("_new"))
    after = scd2_apply_changes(stg_history, change_feed).select(
        "patient_id", "effective_from", "effective_to", nothing.alias("_old"), profile.alias("_new"))
    versions = write_table(before.distinct().unionByName(after), f"{run_folder(spark, 'restated_periods')}/versions")
    days = (versions.select("patient_id", F.explode(F.array("effective_from", "effective_to")).alias("since"))
            .where(F.col("patient_id").isNotNull() & F.col("since").isNotNull()).distinct())
    found = (point_in_time_join(days, versions, "patient_id", "since", long_history=1_000)
             .groupBy("patient_id", "since")
             .agg(F.count_distinct("_old").alias("previous_profiles"), F.max("_old").alias("_old"),
                  F.max(F.when(F.col("_new").isNotNull(), F.struct("effective_from", "_new"))).alias("v")))
    ends = days.withColumn("until", F.lead("since").over(Window.partitionBy("patient_id").orderBy("since")))
    unchanged = (F.col("previous_profiles") == 1) & (F.col("_old") == F.col("v._new"))
    periods = (found.where(F.col("v").isNotNull() & ~F.coalesce(unchanged, F.lit(False))).join(ends, ["patient_id", "since"])
               .select("patient_id", "since", "until", "v.effective_from", "v._new.*", "previous_profiles"))
    return write_table(periods, f"{run_folder(spark, 'restated_periods')}/periods")


def profile_type(stg_history: DataFrame) -> T.StructType:
    """Type of a profile: the attributes that a version of the history holds."""
    return T.StructType([T.StructField(a, stg_history.schema[a].dataType) for a in PROFILE_ATTRS])


def claims_as_of(stg_claims: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """Claims as known on ``as_of``: later submissions removed, later payments
    rolled back to pending with no reimbursement and no payment time.

    ``as_of`` may be a column, to replay claims at many dates in one plan.
    """
    a = as_of if isinstance(as_of, F.Column) else F.lit(as_of)
    later_paid = F.col("paid_at").isNotNull() & (F.col("paid_at").cast("date") > a)
    return (stg_claims.where(F.col("submitted_at").cast("date") <= a)
            .withColumns({
                "claim_status": F.when(later_paid, F.lit("pending")).otherwise(F.col("claim_status")),
                "reimbursement_amount": F.when(later_paid, F.lit(0).cast("decimal(18,2)"))
                .otherwise(F.col("reimbursement_amount")),
                "paid_at": F.when(later_paid, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("paid_at")),
            }))


# SQL text of the profile and claim time-travel jobs (second-engine restatement used by the tests).
PROFILE_AS_OF_DATE = "2026-01-01"
CLAIMS_AS_OF_DATE = "2026-06-30"

PATIENT_PROFILE_AS_OF_SQL = with_models(f"""
SELECT patient_key, patient_id, city, state, preferred_language, payer_id, effective_from, effective_to,
       CAST(count(*) OVER (PARTITION BY patient_id) AS BIGINT) AS matching_versions
FROM dim_patient
WHERE effective_from <= DATE '{PROFILE_AS_OF_DATE}'
  AND DATE '{PROFILE_AS_OF_DATE}' < coalesce(effective_to, DATE '9999-12-31')""", "dim_patient")

AS_OF_PROFILE_VIOLATIONS_SQL = """
WITH e AS (SELECT DISTINCT encounter_id, patient_id, CAST(start_ts AS DATE) AS encounter_date FROM encounters)
SELECT e.encounter_id, e.patient_id, e.encounter_date, CAST(count(h.patient_id) AS BIGINT) AS matching_versions
FROM e LEFT JOIN patient_profile_history h ON h.patient_id = e.patient_id AND h.effective_from <= e.encounter_date
     AND e.encounter_date < coalesce(h.effective_to, DATE '9999-12-31')
GROUP BY 1, 2, 3 HAVING count(h.patient_id) <> 1"""

CLAIMS_AS_OF_SQL = f"""
SELECT claim_id, encounter_id, patient_id, payer_id, submitted_at,
       CASE WHEN paid_at IS NOT NULL AND CAST(paid_at AS DATE) > DATE '{CLAIMS_AS_OF_DATE}' THEN NULL
            ELSE paid_at END AS paid_at,
       billed_amount, allowed_amount,
       CASE WHEN paid_at IS NOT NULL AND CAST(paid_at AS DATE) > DATE '{CLAIMS_AS_OF_DATE}'
            THEN CAST(0 AS DECIMAL(18,2)) ELSE reimbursement_amount END AS reimbursement_amount,
       CASE WHEN paid_at IS NOT NULL AND CAST(paid_at AS DATE) > DATE '{CLAIMS_AS_OF_DATE}' THEN 'pending'
            ELSE claim_status END AS claim_status
FROM claims WHERE CAST(submitted_at AS DATE) <= DATE '{CLAIMS_AS_OF_DATE}'"""

SCD2_APPLY_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT * FROM patient_profile_history),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn
                     FROM profile_change_feed) WHERE rn = 1),
ev AS (
  SELECT patient_id, city, state, preferred_language, payer_id, effective_from AS day, 0 AS src,
         effective_to AS h_to, payer_id AS h_payer, state AS h_state, city AS h_city,
         preferred_language AS h_lang, NULL::INTEGER AS seq, NULL::TIMESTAMP AS rcv, NULL::VARCHAR AS cid
  FROM h
  UNION ALL
  SELECT patient_id, city, state, preferred_language, payer_id, change_date, 1, NULL, NULL, NULL, NULL, NULL,
         sequence_no, received_at, change_id
  FROM f),
last_of_day AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, day ORDER BY src DESC,
                   h_to DESC NULLS FIRST, h_payer DESC NULLS LAST, h_state DESC NULLS LAST, h_city DESC NULLS LAST,
                   h_lang DESC NULLS LAST, seq DESC NULLS LAST, rcv DESC NULLS LAST, cid DESC NULLS LAST) AS rn
                 FROM ev) WHERE rn = 1),
marked AS (
  SELECT *, lag(day) OVER w IS NOT NULL
            AND city IS NOT DISTINCT FROM lag(city) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w
            AND preferred_language IS NOT DISTINCT FROM lag(preferred_language) OVER w
            AND payer_id IS NOT DISTINCT FROM lag(payer_id) OVER w AS noop
  FROM last_of_day WINDOW w AS (PARTITION BY patient_id ORDER BY day)),
kept AS (SELECT * FROM marked WHERE NOT noop)
SELECT patient_id, city, state, preferred_language, payer_id, day AS effective_from,
       lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS effective_to,
       lead(day) OVER (PARTITION BY patient_id ORDER BY day) IS NULL AS is_current
FROM kept"""

VISITS_RESTATED_BY_PROFILE_CHANGES_SQL = f"""
WITH merged AS ({SCD2_APPLY_CHANGES_SQL}),
visits AS (SELECT DISTINCT encounter_id, patient_id, CAST(start_ts AS DATE) AS encounter_date FROM encounters
           WHERE patient_id IS NOT NULL),
before AS (
    SELECT DISTINCT v.encounter_id, v.patient_id, v.encounter_date,
           row(h.city, h.state, h.preferred_language, h.payer_id)::VARCHAR AS profile
    FROM visits v JOIN patient_profile_history h ON v.patient_id = h.patient_id AND v.encounter_date >= h.effective_from
         AND (v.encounter_date < h.effective_to OR h.effective_to IS NULL)),
previous AS (SELECT encounter_id, patient_id, encounter_date, count(*) AS n, max(profile) AS profile FROM before GROUP BY 1, 2, 3)
SELECT v.encounter_id, v.patient_id, v.encounter_date,
       md5(v.patient_id || '|' || strftime(m.effective_from, '%Y-%m-%d')) AS patient_key,
       m.city, m.state, m.preferred_language, m.payer_id, CAST(coalesce(p.n, 0) AS BIGINT) AS previous_profiles
FROM visits v
JOIN merged m ON v.patient_id = m.patient_id AND v.encounter_date >= m.effective_from
     AND (v.encounter_date < m.effective_to OR m.effective_to IS NULL)
LEFT JOIN previous p ON v.encounter_id IS NOT DISTINCT FROM p.encounter_id AND v.patient_id = p.patient_id
     AND v.encounter_date = p.encounter_date
WHERE NOT coalesce(p.n = 1 AND p.profile = row(m.city, m.state, m.preferred_language, m.payer_id)::VARCHAR, false)"""
