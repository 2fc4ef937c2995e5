"""The gated refresh publishes only when both check phases pass."""

import datetime as dt

from builders import T, clean_tables, frame
from caregrid.plans import pipeline
from caregrid.plans.warehouse import Warehouse

D1, D2 = dt.date(2026, 8, 10), dt.date(2026, 8, 11)


def test_models_are_published_only_after_their_checks_pass(spark, scratch):
    t = clean_tables(spark)
    # A second current version of one patient, made up for the test, fails the mart checks.
    bad = dict(t, patient_profile_history=t["patient_profile_history"].unionByName(frame(
        spark, "patient_profile_history", [("PAT-2", "Dallas", "TX", "en", "PAY-002", D1, None, True)])))
    verdict = pipeline.check_and_publish(spark, Warehouse(bad), f"{scratch}/bad", D1).first()
    assert (verdict.status, verdict.failed_error_checks, verdict.total_checks) == ("fail", 1, 5)
    assert pipeline.read_published(spark, f"{scratch}/bad") == {} and not pipeline.ready_markers(spark, f"{scratch}/bad")

    assert pipeline.check_and_publish(spark, Warehouse(t), f"{scratch}/good", D1).first().status == "pass"
    assert pipeline.read_published(spark, f"{scratch}/good")["mart_payer_financials_monthly"].count() > 0
    assert pipeline.ready_markers(spark, f"{scratch}/good") == [f"ready_for_refresh={D1.isoformat()}"]


def test_run_summary_items(spark):
    t = clean_tables(spark)
    from caregrid.entities import MANIFEST_SCHEMA
    manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    rows = {r.item: (r.value, r.verdict) for r in pipeline.run_summary(t, manifest, D1).collect()}
    assert rows["clinical_encounters"] == (3, None) and rows["manifest_entries"] == (0, None)
    assert rows["staging_checks"] == (8, "fail")   # no manifest row for any of the eight entities
    assert rows["mart_checks"] == (0, "pass")
