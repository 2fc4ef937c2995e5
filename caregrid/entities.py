"""The eight landed source entities: their schemas, keys and links.

Each entity comes from one source system and lands as ``<source>_<entity>``.
Schemas are explicit so raw JSON is never type-inferred, and the staging views
cast to exactly these types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, D, TS_NTZ, TS = T.StringType(), T.DateType(), T.TimestampNTZType(), T.TimestampType()
I, L, B = T.IntegerType(), T.LongType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("patient_id", S), ("birth_date", D), ("sex", S), ("created_at", TS_NTZ)),
    "providers": _schema(("provider_id", S), ("clinic_id", S), ("specialty", S), ("employment_type", S),
                         ("weekly_capacity_hours", I), ("active_flag", B)),
    "clinics": _schema(("clinic_id", S), ("clinic_name", S), ("city", S), ("state", S), ("timezone", S)),
    "encounters": _schema(("encounter_id", S), ("patient_id", S), ("provider_id", S), ("clinic_id", S),
                          ("payer_id", S), ("start_ts", TS_NTZ), ("end_ts", TS_NTZ),
                          ("scheduled_duration_minutes", I), ("session_type", S), ("status", S),
                          ("base_encounter_cost", MONEY)),
    "patient_profile_history": _schema(("patient_id", S), ("city", S), ("state", S), ("preferred_language", S),
                                       ("payer_id", S), ("effective_from", D), ("effective_to", D),
                                       ("is_current", B)),
    "referrals": _schema(("referral_id", S), ("patient_id", S), ("clinic_id", S), ("referral_date", D),
                         ("source_channel", S), ("referral_status", S), ("intake_scheduled_at", TS_NTZ),
                         ("converted_at", TS_NTZ)),
    "payers": _schema(("payer_id", S), ("payer_name", S), ("payer_type", S)),
    "claims": _schema(("claim_id", S), ("encounter_id", S), ("patient_id", S), ("payer_id", S),
                      ("submitted_at", TS_NTZ), ("paid_at", TS_NTZ), ("billed_amount", MONEY),
                      ("allowed_amount", MONEY), ("reimbursement_amount", MONEY), ("claim_status", S)),
    "profile_change_feed": _schema(("change_id", S), ("patient_id", S), ("change_date", D), ("sequence_no", I),
                                   ("city", S), ("state", S), ("preferred_language", S), ("payer_id", S),
                                   ("received_at", TS_NTZ)),
}

MANIFEST_SCHEMA = _schema(("source", S), ("entity", S), ("ingest_date", D), ("object_key", S),
                          ("row_count", L), ("byte_count", L), ("sha256", S), ("ingested_at_utc", TS),
                          ("synthetic_only", B))


@dataclass(frozen=True)
class Entity:
    source: str
    entity: str
    key: str | None = None
    id_prefix: str | None = None

    @property
    def landing_name(self) -> str:
        return f"{self.source}_{self.entity}"

    @property
    def schema(self) -> T.StructType:
        return SCHEMAS[self.entity]


# The eight source entities in landing order (source system, entity, primary key, id prefix).
ENTITIES: list[Entity] = [
    Entity("clinical", "patients", "patient_id", "PAT-"),
    Entity("clinical", "providers", "provider_id", "PRV-"),
    Entity("clinical", "clinics", "clinic_id", "CLN-"),
    Entity("clinical", "encounters", "encounter_id", "ENC-"),
    Entity("crm", "patient_profile_history"),
    Entity("crm", "referrals", "referral_id", "REF-"),
    Entity("finance", "payers", "payer_id", "PAY-"),
    Entity("finance", "claims", "claim_id", "CLM-"),
]
ENTITY_BY_NAME = {e.entity: e for e in ENTITIES}

# Entities whose primary key is checked for nulls and repeats before modelling.
KEYED_ENTITIES = ["patients", "providers", "clinics", "encounters", "referrals", "claims"]

# Child-to-parent links checked on landing: (check name, child, child column, parent, parent column).
RELATIONSHIPS = [
    ("encounter_patient", "encounters", "patient_id", "patients", "patient_id"),
    ("encounter_provider", "encounters", "provider_id", "providers", "provider_id"),
    ("encounter_clinic", "encounters", "clinic_id", "clinics", "clinic_id"),
    ("claim_encounter", "claims", "encounter_id", "encounters", "encounter_id"),
    ("claim_patient", "claims", "patient_id", "patients", "patient_id"),
    ("claim_payer", "claims", "payer_id", "payers", "payer_id"),
    ("referral_patient", "referrals", "patient_id", "patients", "patient_id"),
    ("profile_patient", "patient_profile_history", "patient_id", "patients", "patient_id"),
]

# Identifier prefixes every id must carry: (table, column, prefix).
ID_PREFIXES = [
    ("patients", "patient_id", "PAT-"),
    ("providers", "provider_id", "PRV-"),
    ("clinics", "clinic_id", "CLN-"),
    ("encounters", "encounter_id", "ENC-"),
    ("referrals", "referral_id", "REF-"),
    ("payers", "payer_id", "PAY-"),
    ("claims", "claim_id", "CLM-"),
]

SOURCE_TABLES = [e.entity for e in ENTITIES]
