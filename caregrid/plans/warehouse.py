"""The warehouse model graph as one lazily built object.

``Warehouse`` wires staging -> dimensions -> facts -> marts for one set of
landed tables.  Every attribute is a DataFrame (a plan, not data) built once on
first use, so a job that needs only the referral fact never plans the claims.
``materialize`` writes the facts to storage and rebinds them to the stored
copies, which is how the daily refresh keeps marts and checks from
recomputing the joins.
"""

from __future__ import annotations

from functools import cached_property
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.plans import dimensions as dims
from caregrid.plans import facts, marts, staging
from caregrid.plans.quality import fact_metrics
from caregrid.sources.tables import TableFolder, write_measured

MODEL_TABLES = ["dim_clinic_location", "dim_provider", "dim_payer", "dim_patient", "dim_date",
                "fct_encounters", "fct_referrals", "mart_clinic_utilization_monthly",
                "mart_payer_financials_monthly", "mart_referral_funnel_monthly"]


class Warehouse:
    def __init__(self, landed: Mapping[str, DataFrame] | TableFolder, hot_key_rows: int | None = 250_000,
                 salts: int | None = None, claims_override: DataFrame | None = None):
        self.landed = landed
        self.hot_key_rows = hot_key_rows
        self.salts = salts
        self._claims_override = claims_override
        self.measured: dict[str, dict[str, int]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Warehouse":
        return cls(TableFolder(spark, folder), **kw)

    # staging -------------------------------------------------------------
    def stg(self, entity: str) -> DataFrame:
        if entity == "claims" and self._claims_override is not None:
            return staging.stg_claims(self._claims_override)
        return staging.STAGING[entity](self.landed[entity])

    # dimensions ----------------------------------------------------------
    @cached_property
    def dim_clinic_location(self) -> DataFrame:
        return dims.dim_clinic_location(self.stg("clinics"))

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dims.dim_provider(self.stg("providers"))

    @cached_property
    def dim_payer(self) -> DataFrame:
        return dims.dim_payer(self.stg("payers"))

    @cached_property
    def dim_patient(self) -> DataFrame:
        return dims.dim_patient(self.stg("patient_profile_history"), self.stg("patients"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.stg("encounters"))

    # facts ---------------------------------------------------------------
    @cached_property
    def int_claims_by_encounter(self) -> DataFrame:
        return facts.int_claims_by_encounter(self.stg("claims"))

    @cached_property
    def encounter_base(self) -> DataFrame:
        return facts.encounter_base(self.stg("encounters"), self.dim_patient, self.dim_provider,
                                    self.dim_clinic_location, self.dim_payer,
                                    hot_key_rows=self.hot_key_rows, salts=self.salts)

    @cached_property
    def fact_claim_rollup(self) -> DataFrame:
        return facts.fact_claim_rollup(self.stg("claims"))

    @cached_property
    def fct_encounters(self) -> DataFrame:
        return facts.attach_claims(self.encounter_base, self.fact_claim_rollup)

    @cached_property
    def fct_referrals(self) -> DataFrame:
        return facts.fct_referrals(self.stg("referrals"), self.dim_patient, self.dim_clinic_location,
                                   hot_key_rows=self.hot_key_rows, salts=self.salts)

    def visits_in_context(self, *attributes: str) -> DataFrame:
        """Rows of the encounter fact, before claims, with attributes of the patient version each was matched to."""
        return facts.encounter_base(self.stg("encounters"), self.dim_patient, self.dim_provider,
                                    self.dim_clinic_location, self.dim_payer,
                                    hot_key_rows=self.hot_key_rows, salts=self.salts, context=attributes)

    def encounters_with_patient(self, *attributes: str) -> DataFrame:
        """The encounter fact with ``patient_<attribute>`` of the patient version each row was matched to.

        A patient key does not single out a version, since two may start on one
        day; the attributes come from the match itself and repeat no row.
        """
        rows = facts.attach_claims(self.visits_in_context(*attributes), self.fact_claim_rollup, context=attributes)
        return rows.withColumnsRenamed({a: f"patient_{a}" for a in attributes})

    def referrals_with_patient(self, *attributes: str) -> DataFrame:
        """The referral fact with ``patient_<attribute>`` of the patient version each row was matched to."""
        return self.referrals_in_context(*attributes).withColumnsRenamed({a: f"patient_{a}" for a in attributes})

    def referrals_in_context(self, *attributes: str) -> DataFrame:
        """Rows of the referral fact with attributes of the patient version each was matched to."""
        return facts.fct_referrals(self.stg("referrals"), self.dim_patient, self.dim_clinic_location,
                                   hot_key_rows=self.hot_key_rows, salts=self.salts, context=attributes)

    # marts ---------------------------------------------------------------
    @cached_property
    def mart_clinic_utilization_monthly(self) -> DataFrame:
        return marts.mart_clinic_utilization_monthly(self.fct_encounters, self.dim_clinic_location)

    @cached_property
    def mart_payer_financials_monthly(self) -> DataFrame:
        return marts.mart_payer_financials_monthly(self.fct_encounters, self.dim_payer)

    @cached_property
    def mart_referral_funnel_monthly(self) -> DataFrame:
        return marts.mart_referral_funnel_monthly(self.fct_referrals, self.dim_clinic_location)

    # views -----------------------------------------------------------------
    def register_views(self, prefix: str = "") -> list[str]:
        """Expose staging views and the claim roll-up as temporary views (lazy, no data written)."""
        names = []
        for entity in ("patients", "providers", "clinics", "payers", "encounters", "patient_profile_history",
                       "referrals", "claims"):
            name = f"{prefix}stg_{entity}"
            self.stg(entity).createOrReplaceTempView(name)
            names.append(name)
        self.int_claims_by_encounter.createOrReplaceTempView(f"{prefix}int_claims_by_encounter")
        return names + [f"{prefix}int_claims_by_encounter"]

    # storage -------------------------------------------------------------
    def write_model(self, name: str, folder: str, part: str = "") -> DataFrame:
        """Write one model to ``folder/name`` (or its subfolder ``part``) and rebind it to the stored copy.

        ``measured`` keeps what was counted on the way: the ``rows`` and, of the
        encounter fact, all that its checks need.
        """
        metrics = {"rows": F.count(F.lit(1))} | (fact_metrics() if name == "fct_encounters" else {})
        stored, self.measured[name] = write_measured(getattr(self, name), f"{folder}/{name}/{part}".rstrip("/"), metrics)
        self.__dict__[name] = stored
        return stored

    def materialize(self, folder: str, names: list[str] | None = None, part: str = "") -> dict[str, DataFrame]:
        """Write the models in dependency order; later models read earlier stored ones."""
        return {n: self.write_model(n, folder, part) for n in (names or MODEL_TABLES)}
