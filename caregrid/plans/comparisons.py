"""Reports that set facts beside other facts or beside staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import ratio
from caregrid.plans import facts as _facts  # registers the model SQL texts
from caregrid.plans.dimensions import calendar_attributes
from caregrid.plans.measures import ENCOUNTER_MEASURES, REFERRAL_MEASURES, star_query
from caregrid.plans.sqltext import with_models


def care_and_referrals_by_language_quarter(wh) -> DataFrame:
    """Visits and referrals per quarter and the patient's language at the time.

    The language is that of the profile version each fact row was matched to.
    Both facts are reduced to the grain first and then added up, so neither
    multiplies the other and null languages form one group.
    """
    def grain(day: str) -> list:
        return [F.year(day).alias("year"), F.quarter(day).alias("quarter"), "preferred_language"]

    visits = (wh.visits_in_context("preferred_language").groupBy(*grain("encounter_date_key"))
              .agg(F.count(F.lit(1)).alias("total_encounters"),
                   F.count_if(F.col("encounter_status") == "completed").alias("completed_encounters"),
                   F.count_if(F.col("encounter_status") == "no_show").alias("_no_shows")))
    referred = (wh.referrals_in_context("preferred_language").groupBy(*grain("referral_date_key"))
                .agg(F.count(F.lit(1)).alias("referrals"), F.sum("converted_flag").alias("converted_referrals")))
    counts = ["total_encounters", "completed_encounters", "_no_shows", "referrals", "converted_referrals"]
    both = (visits.unionByName(referred, allowMissingColumns=True).groupBy("year", "quarter", "preferred_language")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))
    return both.select("year", "quarter", "preferred_language", "total_encounters", "completed_encounters",
                       ratio(F.col("_no_shows"), F.col("total_encounters")).alias("no_show_rate"),
                       "referrals", "converted_referrals",
                       ratio(F.col("converted_referrals"), F.col("referrals")).alias("referral_conversion_rate"))


def measures_by_patient_and_calendar(wh, languages: list[str], weekdays: tuple[int, int]) -> DataFrame:
    """Attendance and referrals by the patient's state and the weekday, filtered by both dimensions.

    Counts visits and referrals of patients who spoke one of ``languages`` at
    the time, on the weekdays from ``weekdays[0]`` to ``weekdays[1]`` (Sunday is
    0).  A state and day with rows in only one fact has counts of 0 and no rates
    for the other.
    """
    by, attributes = ["patient_state", "day_name"], ("state", "preferred_language")
    filters = {"patient_preferred_language": F.col("patient_preferred_language").isin(languages),
               "day_of_week_number": F.col("day_of_week_number").between(*weekdays)}
    visits = star_query(wh.encounters_with_patient(*attributes), ENCOUNTER_MEASURES,
                        ["total_encounters", "completed_encounters", "no_show_rate", "completed_care_hours"], by,
                        fact_columns=calendar_attributes("encounter_date_key"), dim_filters=filters)
    referred = star_query(wh.referrals_with_patient(*attributes), REFERRAL_MEASURES,
                          ["referrals", "converted_referrals", "referral_conversion_rate"], by,
                          fact_columns=calendar_attributes("referral_date_key"), dim_filters=filters)
    # Each fact gives at most one row per state and day, so the sum is that row's value.
    totals = [F.sum(c).alias(c) if c.endswith("rate") else F.coalesce(F.sum(c), F.lit(0)).alias(c)
              for c in (visits.columns + referred.columns) if c not in by]
    both = visits.unionByName(referred, allowMissingColumns=True).groupBy(*by).agg(*totals)
    return both.withColumnRenamed("patient_state", "state")


def clinic_weekly_capacity(wh, first_week: dt.date, weeks: int) -> DataFrame:
    """Completed care hours against the weekly hours of each clinic's active providers.

    Care counts for the provider's home clinic, wherever it took place.  Every
    clinic with staff has a row for each of the ``weeks`` (Monday to Sunday,
    starting ``first_week``), idle ones included.
    """
    last_week = first_week + dt.timedelta(weeks=weeks - 1)
    staff = wh.dim_provider.where("active_flag")
    offered = (staff.groupBy("clinic_id").agg(F.coalesce(F.sum("weekly_capacity_hours"), F.lit(0)).alias("capacity_hours"))
               .withColumn("week_start", F.explode(F.sequence(F.lit(first_week), F.lit(last_week),
                                                              F.expr("INTERVAL 7 DAYS")))))
    day = F.col("encounter_date_key")
    minutes = (wh.fct_encounters
               .where((day >= F.lit(first_week)) & (day < F.lit(last_week + dt.timedelta(weeks=1))))
               .groupBy("provider_key", F.trunc(day, "week").alias("week_start"))
               .agg(F.sum("actual_duration_minutes").alias("minutes")))
    held = minutes.join(staff.select("provider_key", "clinic_id"), "provider_key").drop("provider_key")
    hours = F.coalesce(F.sum("minutes"), F.lit(0)) / F.lit(60.0)
    return (offered.unionByName(held, allowMissingColumns=True).groupBy("clinic_id", "week_start")
            .agg(F.sum("capacity_hours").cast("bigint").alias("capacity_hours"),
                 hours.alias("completed_care_hours"))
            .withColumn("utilization", ratio(F.col("completed_care_hours"), F.col("capacity_hours"))))


# SQL text of the reports (second-engine restatement used by the tests).
CARE_AND_REFERRALS_BY_LANGUAGE_QUARTER_SQL = with_models("""
, rows AS (
    SELECT CAST(e.start_ts AS DATE) AS day, p.preferred_language, 1 AS visit, e.encounter_status AS status, 0 AS referral, 0 AS won
    FROM stg_encounters e
    JOIN dim_patient p ON e.patient_id = p.patient_id AND CAST(e.start_ts AS DATE) >= p.effective_from
         AND CAST(e.start_ts AS DATE) < coalesce(p.effective_to, DATE '9999-12-31')
    JOIN dim_provider USING (provider_id)
    JOIN dim_clinic_location c ON e.clinic_id = c.clinic_id
    JOIN dim_payer y ON e.payer_id = y.payer_id
    UNION ALL
    SELECT r.referral_date, p.preferred_language, 0, NULL, 1, CAST(r.converted_at IS NOT NULL AS INT)
    FROM stg_referrals r
    JOIN dim_patient p ON r.patient_id = p.patient_id AND r.referral_date >= p.effective_from
         AND r.referral_date < coalesce(p.effective_to, DATE '9999-12-31')
    JOIN dim_clinic_location c ON r.clinic_id = c.clinic_id)
SELECT CAST(year(day) AS INT) AS year, CAST(quarter(day) AS INT) AS quarter, preferred_language,
       CAST(sum(visit) AS BIGINT) AS total_encounters,
       CAST(count(*) FILTER (WHERE status = 'completed') AS BIGINT) AS completed_encounters,
       count(*) FILTER (WHERE status = 'no_show') / nullif(CAST(sum(visit) AS DOUBLE), 0) AS no_show_rate,
       CAST(sum(referral) AS BIGINT) AS referrals, CAST(sum(won) AS BIGINT) AS converted_referrals,
       sum(won) / nullif(CAST(sum(referral) AS DOUBLE), 0) AS referral_conversion_rate
FROM rows GROUP BY ALL""", "stg_encounters", "stg_referrals", "dim_patient", "dim_provider", "dim_clinic_location", "dim_payer")

CLINIC_WEEKLY_CAPACITY_SQL = with_models("""
, staff AS (SELECT provider_id, provider_key, clinic_id, weekly_capacity_hours FROM dim_provider WHERE active_flag),
weeks AS (SELECT CAST(unnest(range(DATE '2025-08-11', DATE '2026-08-10', INTERVAL 7 DAYS)) AS DATE) AS week_start),
care AS (
    SELECT s.clinic_id, CAST(date_trunc('week', f.encounter_date_key) AS DATE) AS week_start,
           sum(f.actual_duration_minutes) AS minutes
    FROM fct_encounters f JOIN staff s USING (provider_key) GROUP BY 1, 2)
SELECT o.clinic_id, w.week_start, CAST(o.hours AS BIGINT) AS capacity_hours,
       coalesce(CAST(c.minutes AS DOUBLE), 0) / 60 AS completed_care_hours,
       coalesce(CAST(c.minutes AS DOUBLE), 0) / 60 / nullif(o.hours, 0) AS utilization
FROM (SELECT clinic_id, coalesce(sum(weekly_capacity_hours), 0) AS hours FROM staff GROUP BY 1) o CROSS JOIN weeks w
LEFT JOIN care c ON c.clinic_id IS NOT DISTINCT FROM o.clinic_id AND c.week_start = w.week_start""",
                                         "dim_provider", "fct_encounters")

MEASURES_BY_PATIENT_AND_CALENDAR_SQL = with_models("""
, visits AS (
    SELECT p.state, dayname(CAST(e.start_ts AS DATE)) AS day_name, count(*) AS n,
           count(*) FILTER (WHERE e.encounter_status = 'completed') AS completed,
           count(*) FILTER (WHERE e.encounter_status = 'no_show') AS missed,
           sum(CASE WHEN e.encounter_status = 'completed'
                    THEN greatest(0, coalesce(date_diff('minute', e.start_ts, e.end_ts), 0)) ELSE 0 END) AS minutes
    FROM stg_encounters e
    JOIN dim_patient p ON e.patient_id = p.patient_id AND CAST(e.start_ts AS DATE) >= p.effective_from
         AND CAST(e.start_ts AS DATE) < coalesce(p.effective_to, DATE '9999-12-31')
    JOIN dim_provider USING (provider_id)
    JOIN dim_clinic_location c ON e.clinic_id = c.clinic_id
    JOIN dim_payer y ON e.payer_id = y.payer_id
    WHERE p.preferred_language IN ('Spanish', 'Somali', 'Hmong') AND dayofweek(e.start_ts) BETWEEN 1 AND 5
    GROUP BY 1, 2),
referred AS (
    SELECT p.state, dayname(r.referral_date) AS day_name, count(*) AS n, count(r.converted_at) AS won
    FROM stg_referrals r
    JOIN dim_patient p ON r.patient_id = p.patient_id AND r.referral_date >= p.effective_from
         AND r.referral_date < coalesce(p.effective_to, DATE '9999-12-31')
    JOIN dim_clinic_location c ON r.clinic_id = c.clinic_id
    WHERE p.preferred_language IN ('Spanish', 'Somali', 'Hmong') AND dayofweek(r.referral_date) BETWEEN 1 AND 5
    GROUP BY 1, 2)
SELECT coalesce(v.state, r.state) AS state, coalesce(v.day_name, r.day_name) AS day_name,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_encounters, CAST(coalesce(v.completed, 0) AS BIGINT) AS completed_encounters,
       v.missed / CAST(v.n AS DOUBLE) AS no_show_rate, coalesce(CAST(v.minutes AS DOUBLE), 0) / 60 AS completed_care_hours,
       CAST(coalesce(r.n, 0) AS BIGINT) AS referrals, CAST(coalesce(r.won, 0) AS BIGINT) AS converted_referrals,
       r.won / CAST(r.n AS DOUBLE) AS referral_conversion_rate
FROM visits v FULL JOIN referred r ON v.state IS NOT DISTINCT FROM r.state AND v.day_name = r.day_name""",
                                                    "stg_encounters", "stg_referrals", "dim_patient", "dim_provider",
                                                    "dim_clinic_location", "dim_payer")
