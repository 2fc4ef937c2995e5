"""Small hand-built tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from caregrid.entities import SCHEMAS

D = dt.date
T = dt.datetime


def frame(spark, entity, rows):
    return spark.createDataFrame(rows, SCHEMAS[entity])


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def clean_tables(spark):
    """A tiny, internally consistent clinic network that passes every check."""
    clinics = frame(spark, "clinics", [("CLN-001", "North", "Austin", "TX", "America/Chicago"),
                                       ("CLN-002", "South", "Dallas", "TX", "America/Chicago")])
    payers = frame(spark, "payers", [("PAY-001", "Acme Health", "commercial"),
                                     ("PAY-002", "State Plan", "medicaid_managed")])
    providers = frame(spark, "providers", [("PRV-01", "CLN-001", "speech", "full_time", 40, True),
                                           ("PRV-02", "CLN-002", "ot", "part_time", 20, False)])
    patients = frame(spark, "patients", [("PAT-1", D(2018, 1, 1), "F", T(2025, 1, 1)),
                                         ("PAT-2", D(2019, 5, 5), "M", T(2025, 1, 2))])
    history = frame(spark, "patient_profile_history", [
        ("PAT-1", "Austin", "TX", "en", "PAY-001", D(2025, 1, 1), D(2026, 1, 1), False),
        ("PAT-1", "Austin", "TX", "es", "PAY-002", D(2026, 1, 1), None, True),
        ("PAT-2", "Dallas", "TX", "en", "PAY-002", D(2025, 1, 1), None, True)])
    encounters = frame(spark, "encounters", [
        ("ENC-1", "PAT-1", "PRV-01", "CLN-001", "PAY-001", T(2025, 9, 1, 10, 0, 59), T(2025, 9, 1, 11, 1, 1), 60,
         "speech_session", "completed", money(100)),
        ("ENC-2", "PAT-1", "PRV-01", "CLN-001", "PAY-002", T(2026, 2, 1, 9, 0), T(2026, 2, 1, 9, 30), 30,
         "speech_session", "no_show", money(80)),
        ("ENC-3", "PAT-2", "PRV-02", "CLN-002", "PAY-002", T(2026, 2, 3, 9, 0), T(2026, 2, 3, 9, 45), 45,
         "ot_session", "completed", money(90))])
    claims = frame(spark, "claims", [
        ("CLM-1", "ENC-1", "PAT-1", "PAY-001", T(2025, 9, 5), None, money(100), money(80), money(0), "denied"),
        ("CLM-2", "ENC-1", "PAT-1", "PAY-001", T(2025, 10, 5), T(2025, 11, 1), money(100), money(80), money(70),
         "paid"),
        ("CLM-3", "ENC-3", "PAT-2", "PAY-002", T(2026, 2, 10), None, money(90), money(60), money(0), "pending")])
    referrals = frame(spark, "referrals", [
        ("REF-1", "PAT-1", "CLN-001", D(2025, 8, 20), "web", "converted", T(2025, 8, 25), T(2025, 9, 1)),
        ("REF-2", "PAT-2", "CLN-002", D(2026, 1, 10), "web", "contacted", None, T(2026, 1, 30))])
    return {"clinics": clinics, "payers": payers, "providers": providers, "patients": patients,
            "patient_profile_history": history, "encounters": encounters, "claims": claims,
            "referrals": referrals}
