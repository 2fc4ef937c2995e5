"""Typed staging views: strict casts of the landed entities, nothing filtered.

Staging keeps every landed row (repeats, nulls, odd case and blanks) and only
fixes the column types to the entity schema, so any cleaning decision stays visible
in the models downstream.  Each view is a plain projection that Catalyst folds
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.entities import SCHEMAS
from caregrid.plans.sqltext import register, with_models


def _typed(df: DataFrame, entity: str, renames: dict[str, str] | None = None) -> DataFrame:
    renames = renames or {}
    return df.select(*[F.col(f.name).cast(f.dataType).alias(renames.get(f.name, f.name))
                       for f in SCHEMAS[entity].fields])


def stg_patients(patients: DataFrame) -> DataFrame:
    return _typed(patients, "patients")


def stg_providers(providers: DataFrame) -> DataFrame:
    return _typed(providers, "providers")


def stg_clinics(clinics: DataFrame) -> DataFrame:
    return _typed(clinics, "clinics")


def stg_payers(payers: DataFrame) -> DataFrame:
    return _typed(payers, "payers")


def stg_encounters(encounters: DataFrame) -> DataFrame:
    """Encounters with ``status`` renamed to ``encounter_status`` (values unchanged)."""
    return _typed(encounters, "encounters", {"status": "encounter_status"})


def stg_patient_profile_history(history: DataFrame) -> DataFrame:
    return _typed(history, "patient_profile_history")


def stg_referrals(referrals: DataFrame) -> DataFrame:
    return _typed(referrals, "referrals")


def stg_claims(claims: DataFrame) -> DataFrame:
    return _typed(claims, "claims")


STAGING = {
    "patients": stg_patients,
    "providers": stg_providers,
    "clinics": stg_clinics,
    "payers": stg_payers,
    "encounters": stg_encounters,
    "patient_profile_history": stg_patient_profile_history,
    "referrals": stg_referrals,
    "claims": stg_claims,
}


_SQL_TYPES = {"string": "VARCHAR", "date": "DATE", "timestamp_ntz": "TIMESTAMP", "int": "INTEGER",
              "boolean": "BOOLEAN", "decimal(18,2)": "DECIMAL(18,2)"}


def _stg_sql(entity: str, renames: dict[str, str] | None = None) -> str:
    renames = renames or {}
    cols = ", ".join(f"CAST({f.name} AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {renames.get(f.name, f.name)}"
                     for f in SCHEMAS[entity].fields)
    return register(f"stg_{entity}", f"SELECT {cols} FROM {entity}")


for _entity in SCHEMAS:
    if _entity != "profile_change_feed":
        _stg_sql(_entity, {"status": "encounter_status"} if _entity == "encounters" else None)

# SQL text of each staging view: a typed projection of the landed table.
STG_PATIENTS_SQL = with_models("SELECT * FROM stg_patients", "stg_patients")
STG_PROVIDERS_SQL = with_models("SELECT * FROM stg_providers", "stg_providers")
STG_CLINICS_SQL = with_models("SELECT * FROM stg_clinics", "stg_clinics")
STG_PAYERS_SQL = with_models("SELECT * FROM stg_payers", "stg_payers")
STG_ENCOUNTERS_SQL = with_models("SELECT * FROM stg_encounters", "stg_encounters")
STG_PATIENT_PROFILE_HISTORY_SQL = with_models("SELECT * FROM stg_patient_profile_history",
                                              "stg_patient_profile_history")
STG_REFERRALS_SQL = with_models("SELECT * FROM stg_referrals", "stg_referrals")
STG_CLAIMS_SQL = with_models("SELECT * FROM stg_claims", "stg_claims")
