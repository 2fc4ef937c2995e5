"""Every check passes on clean data and fails on its injected defect."""

import datetime as dt

from pyspark.sql import functions as F

from builders import D, T, clean_tables, frame, money
from caregrid.operators.checks import summarize
from caregrid.plans import quality
from caregrid.plans.warehouse import Warehouse


def _statuses(df):
    return {r.name: (r.status, r.observed) for r in df.collect()}


def test_staging_checks_pass_on_clean_tables(spark):
    t = clean_tables(spark)
    for check in (quality.dq_not_null, quality.dq_unique, quality.dq_referential_integrity, quality.dq_id_prefix):
        assert all(s == "pass" for s, _ in _statuses(check(t)).values()), check.__name__


def test_staging_checks_fail_on_injected_defects(spark):
    t = clean_tables(spark)
    t["encounters"] = t["encounters"].unionByName(frame(spark, "encounters", [
        ("ENC-1", None, "PRV-99", "CLN-001", "PAY-001", T(2026, 1, 1), None, 30, "x", "completed", money(1)),
        (None, "PAT-1", "PRV-01", "CLN-001", "PAY-001", T(2026, 1, 1), None, 30, "x", "completed", money(1))]))
    nn = _statuses(quality.dq_not_null(t))
    assert nn["not_null::clinical_encounters.encounter_id"] == ("fail", 1.0)
    un = _statuses(quality.dq_unique(t))
    assert un["unique::clinical_encounters.encounter_id"] == ("fail", 2.0)  # one repeat and one null
    ri = _statuses(quality.dq_referential_integrity(t))
    assert ri["referential_integrity::encounter_patient"] == ("fail", 1.0)   # null counts as orphan
    assert ri["referential_integrity::encounter_provider"] == ("fail", 1.0)
    pre = _statuses(quality.dq_id_prefix({**t, "payers": frame(spark, "payers", [("XPAY-1", "n", "self_pay")])}))
    assert pre["id_prefix::payers.payer_id"] == ("fail", 1.0)


def test_manifest_checks(spark):
    t = clean_tables(spark)
    d = dt.date(2026, 8, 10)
    rows = []
    for e, n in [("patients", 2), ("providers", 2), ("clinics", 2), ("encounters", 3)]:
        rows += [("clinical", e, d, f"k/{e}/1", n, 1, "h", dt.datetime(2026, 8, 10, 6), True),
                 ("clinical", e, dt.date(2026, 8, 9), f"k/{e}/0", 1 if e == "encounters" else n, 1, "h",
                  dt.datetime(2026, 8, 9, 6), True)]
    rows += [("crm", "patient_profile_history", d, "k/h/1", 3, 1, "h", dt.datetime(2026, 8, 10, 6), True),
             ("crm", "referrals", d, "k/r/1", 9, 1, "h", dt.datetime(2026, 8, 10, 6), True),
             ("crm", "referrals", d, "k/r/2", 2, 1, "h", dt.datetime(2026, 8, 10, 7), True),   # later run wins
             ("finance", "payers", d, "k/p/1", 2, 1, "h", dt.datetime(2026, 8, 10, 6), True),
             ("finance", "claims", d, "k/c/1", 1, 1, "h", dt.datetime(2026, 8, 10, 6), True),
             ("finance", "claims", d, "k/c/2", 2, 1, "h", dt.datetime(2026, 8, 10, 6), True)]  # one run, two files
    from caregrid.entities import MANIFEST_SCHEMA
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    counts = _statuses(quality.dq_manifest_row_count(t, manifest, d))
    assert all(s == "pass" for s, _ in counts.values()), counts
    delta = _statuses(quality.dq_row_count_delta(t, manifest, d))
    assert delta == {"row_count_delta::clinical.patients": ("pass", 1.0),
                     "row_count_delta::clinical.providers": ("pass", 1.0),
                     "row_count_delta::clinical.clinics": ("pass", 1.0),
                     "row_count_delta::clinical.encounters": ("fail", 3.0)}
    summary = summarize(quality.staging_checks(t, manifest, d)).collect()[0]
    assert (summary.status, summary.failed_error_checks, summary.failed_warning_checks) == ("pass", 0, 1)
    missing = _statuses(quality.dq_manifest_row_count(t, manifest.where(F.col("entity") != "claims"), d))
    assert missing["manifest_row_count::finance.claims"][0] == "fail"


def test_mart_checks_pass_clean_and_fail_on_fanout(spark):
    t = clean_tables(spark)
    wh = Warehouse(t)
    ok = summarize(quality.mart_checks(wh.fct_encounters, t["encounters"], wh.dim_patient)).collect()[0]
    assert ok.status == "pass" and ok.total_checks == 5
    t["patient_profile_history"] = t["patient_profile_history"].unionByName(t["patient_profile_history"])
    wh = Warehouse(t)
    bad = _statuses(quality.mart_checks(wh.fct_encounters, t["encounters"], wh.dim_patient))
    assert bad["fact_grain::encounter_row_count"][0] == "fail"
    assert bad["fact_grain::encounter_key_unique"] == ("fail", 3.0)
    assert bad["scd2::one_current_row"] == ("fail", 2.0)
    assert {r.encounter_id for r in quality.violations_fanout(wh.fct_encounters).collect()} == {"ENC-1", "ENC-2", "ENC-3"}


def test_exactly_one_current_fails_without_history(spark):
    t = clean_tables(spark)
    pats = t["patients"].unionByName(frame(spark, "patients", [("PAT-3", None, None, T(2025, 1, 1))]))
    r = quality.dq_exactly_one_current(pats, t["patient_profile_history"]).collect()[0]
    assert (r.status, r.observed) == ("fail", 1.0)


def test_negative_amounts_fail(spark):
    t = clean_tables(spark)
    t["claims"] = t["claims"].unionByName(frame(spark, "claims", [
        ("CLM-9", "ENC-3", "PAT-2", "PAY-002", T(2026, 2, 11), None, money(-200), money(-100), money(0), "paid")]))
    wh = Warehouse(t)
    r = quality.dq_non_negative(wh.fct_encounters).collect()[0]
    assert (r.status, r.observed) == ("fail", 1.0)
