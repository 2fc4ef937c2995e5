"""Dimensions: clinic, provider, payer, type-2 patient and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.functions import month_start, surrogate_key
from caregrid.plans import staging as _staging  # registers the staging SQL texts
from caregrid.plans.sqltext import register, with_models


def dim_clinic_location(stg_clinics: DataFrame) -> DataFrame:
    return stg_clinics.select(surrogate_key("clinic_id").alias("clinic_key"), "*")


def dim_provider(stg_providers: DataFrame) -> DataFrame:
    """All providers, inactive ones and unknown home clinics included."""
    return stg_providers.select(surrogate_key("provider_id").alias("provider_key"), "*")


def dim_payer(stg_payers: DataFrame) -> DataFrame:
    return stg_payers.select(surrogate_key("payer_id").alias("payer_key"), "*")


def dim_patient(stg_history: DataFrame, stg_patients: DataFrame) -> DataFrame:
    """One row per profile version joined to its patient (exact id match).

    History arrives already versioned; gaps, overlaps and flags are kept as
    given.  Repeated rows on either side repeat the version, and versions of
    unknown patients drop (inner join).
    """
    h = stg_history.alias("h")
    p = stg_patients.select("patient_id", "birth_date", "sex").alias("p")
    return (h.join(p, F.col("h.patient_id") == F.col("p.patient_id"), "inner")
            .select(surrogate_key(F.col("h.patient_id"), F.date_format("h.effective_from", "yyyy-MM-dd"))
                    .alias("patient_key"),
                    F.col("h.patient_id"), F.col("p.birth_date"), F.col("p.sex"),
                    "h.city", "h.state", "h.preferred_language", "h.payer_id",
                    "h.effective_from", "h.effective_to", "h.is_current"))


def calendar_attributes(day: str) -> dict[str, F.Column]:
    """Calendar attributes of a date column, by name; they need no range of days."""
    d = F.col(day)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_start": month_start(d),
        "week_number": F.weekofyear(d),
        "day_of_week_number": F.dayofweek(d) - 1,
        "day_name": F.date_format(d, "EEEE"),
    }


def dim_date(stg_encounters: DataFrame) -> DataFrame:
    """Every day from the first to the last encounter start date, inclusive.

    The bounds come from one global min/max (partially aggregated per task);
    the day list is generated from them, so its size is the date span, not
    the encounter count.
    """
    bounds = stg_encounters.agg(F.min(F.col("start_ts").cast("date")).alias("lo"),
                                F.max(F.col("start_ts").cast("date")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key"))
    return days.select("date_key", *[c.alias(name) for name, c in calendar_attributes("date_key").items()])


# SQL text of the dimensions (second-engine restatement used by the tests).
register("dim_clinic_location", "SELECT md5(clinic_id) AS clinic_key, * FROM stg_clinics", ["stg_clinics"])
register("dim_provider", "SELECT md5(provider_id) AS provider_key, * FROM stg_providers", ["stg_providers"])
register("dim_payer", "SELECT md5(payer_id) AS payer_key, * FROM stg_payers", ["stg_payers"])
register("dim_patient", """
SELECT md5(h.patient_id || '|' || strftime(h.effective_from, '%Y-%m-%d')) AS patient_key,
       h.patient_id, p.birth_date, p.sex, h.city, h.state, h.preferred_language, h.payer_id,
       h.effective_from, h.effective_to, h.is_current
FROM stg_patient_profile_history h JOIN stg_patients p ON h.patient_id = p.patient_id""",
         ["stg_patient_profile_history", "stg_patients"])
register("dim_date", """
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month_number, monthname(d) AS month_name,
       CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week_number, dayname(d) AS day_name
FROM (SELECT CAST(gs AS DATE) AS d
      FROM (SELECT min(CAST(start_ts AS DATE)) AS lo, max(CAST(start_ts AS DATE)) AS hi FROM stg_encounters) b,
           generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(gs)
      WHERE b.lo IS NOT NULL)""", ["stg_encounters"])

DIM_CLINIC_LOCATION_SQL = with_models("SELECT * FROM dim_clinic_location", "dim_clinic_location")
DIM_PROVIDER_SQL = with_models("SELECT * FROM dim_provider", "dim_provider")
DIM_PAYER_SQL = with_models("SELECT * FROM dim_payer", "dim_payer")
DIM_PATIENT_SQL = with_models("SELECT * FROM dim_patient", "dim_patient")
DIM_DATE_SQL = with_models("SELECT * FROM dim_date", "dim_date")
