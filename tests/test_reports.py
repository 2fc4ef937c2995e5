"""Filtered reports, reports across facts and the quarantine, computed by hand."""

import datetime as dt

from pyspark.sql import functions as F

from builders import D, T, clean_tables, frame, money
from caregrid.plans import comparisons, dimensions, profiles, quarantine, reports
from caregrid.plans.warehouse import Warehouse


def test_pages_show_only_what_their_slicers_select(spark, scratch):
    wh = Warehouse(clean_tables(spark))
    this_year = F.col("encounter_date_key") >= F.lit(D(2026, 1, 1))
    pages = [reports.Page("state plan", reports.UTILIZATION, reports.UTILIZATION_GRAIN, this_year, {"payer_type": F.col("payer_type") == "medicaid_managed"}),
             reports.Page("nothing", (reports.utilization_cards, reports.completed_by_month), ("month_start",), F.lit(False)),
             reports.Page("no channel", reports.FUNNEL, reports.FUNNEL_GRAIN, F.col("source_channel") == "fax")]
    rows = {(r.selection, r.report, r.category, r.measure): r.value for r in reports.refresh_pages(wh, pages, f"{scratch}/pages").collect()}
    cards = {k[3]: v for k, v in rows.items() if k[:2] == ("state plan", "utilization_cards")}
    assert cards == {"total_encounters": 2, "completed_encounters": 1, "completed_care_hours": 0.75, "no_show_rate": 0.5}
    assert rows["state plan", "completed_by_month", "2026-02-01", "completed_encounters"] == 1
    assert {k[1:]: v for k, v in rows.items() if k[0] == "nothing"} == {
        ("utilization_cards", None, "total_encounters"): 0, ("utilization_cards", None, "completed_encounters"): 0,
        ("utilization_cards", None, "completed_care_hours"): 0, ("utilization_cards", None, "no_show_rate"): None}
    empty = {k[1:]: v for k, v in rows.items() if k[0] == "no channel"}
    assert empty["funnel_stages", "intake", "count"] == 0 and empty["funnel_cards", None, "referral_conversion_rate"] is None
    assert len(empty) == 7


def test_care_and_referrals_side_by_side(spark):
    rows = comparisons.care_and_referrals_by_language_quarter(Warehouse(clean_tables(spark))).collect()
    assert {tuple(r) for r in rows} == {(2025, 3, "en", 1, 1, 0.0, 1, 1, 1.0), (2026, 1, "es", 1, 0, 1.0, 0, 0, None),
                                        (2026, 1, "en", 1, 1, 0.0, 1, 1, 1.0)}


def test_patient_and_calendar_filters_repeat_no_row(spark):
    t = clean_tables(spark)
    # A second version of PAT-1 from the same day on, and so with the same key, that ended before the visit of September.
    t["patient_profile_history"] = t["patient_profile_history"].unionByName(frame(spark, "patient_profile_history", [
        ("PAT-1", "Waco", "TX", "fr", "PAY-001", D(2025, 1, 1), D(2025, 1, 1), False)]))
    wh = Warehouse(t)
    assert wh.dim_patient.groupBy("patient_key").count().where("count = 2").count() == 1

    def report(languages, weekdays):
        rows = comparisons.measures_by_patient_and_calendar(wh, languages, weekdays).collect()
        return {tuple(r) for r in rows}

    # Visits: Monday 2025-09-01 (en), Sunday 2026-02-01 (es), Tuesday 2026-02-03 (en).
    # Referrals: Wednesday 2025-08-20 (en, converted), Saturday 2026-01-10 (en, converted).
    assert report(["en"], (1, 5)) == {("TX", "Monday", 1, 1, 0.0, 61 / 60, 0, 0, None), ("TX", "Tuesday", 1, 1, 0.0, 0.75, 0, 0, None),
                                      ("TX", "Wednesday", 0, 0, None, 0.0, 1, 1, 1.0)}
    assert report(["es", "fr"], (0, 0)) == {("TX", "Sunday", 1, 0, 1.0, 0.0, 0, 0, None)}
    assert report(["es"], (1, 5)) == set()


def test_calendar_attributes(spark):
    days = spark.createDataFrame([(D(2021, 1, 3),), (D(2020, 12, 31),), (D(2024, 2, 29),)], "day date")
    rows = days.select(*[c.alias(n) for n, c in dimensions.calendar_attributes("day").items()]).collect()
    assert [tuple(r) for r in rows] == [(2021, 1, 1, "January", D(2021, 1, 1), 53, 0, "Sunday"),
                                        (2020, 4, 12, "December", D(2020, 12, 1), 53, 4, "Thursday"),
                                        (2024, 1, 2, "February", D(2024, 2, 1), 9, 4, "Thursday")]


def test_idle_weeks_have_capacity(spark):
    rows = comparisons.clinic_weekly_capacity(Warehouse(clean_tables(spark)), D(2025, 9, 1), 2).collect()
    assert {tuple(r) for r in rows} == {("CLN-001", D(2025, 9, 1), 40, 61 / 60, 61 / 60 / 40),
                                        ("CLN-001", D(2025, 9, 8), 40, 0.0, 0.0)}


def test_rejections_spread_to_dependent_rows(spark, scratch):
    t = clean_tables(spark)
    # Faults made up for the test: a copy, a contradiction, a null key and a visit of an unknown provider.
    copy, other = ("PAT-1", D(2018, 1, 1), "F", T(2025, 1, 1)), ("PAT-2", D(2019, 5, 6), "M", T(2025, 1, 2))
    t["patients"] = t["patients"].unionByName(frame(spark, "patients", [copy, other, (None, None, "F", T(2025, 1, 1))]))
    t["encounters"] = t["encounters"].unionByName(frame(spark, "encounters", [
        ("ENC-4", "PAT-1", "PRV-99", "CLN-001", "PAY-001", T(2026, 1, 1), None, 30, "x", "completed", money(1))]))
    found = quarantine.quarantine(t, f"{scratch}/q", hot_key_rows=2)
    assert {tuple(r) for r in found.collect()} == {
        ("patients", "PAT-1", "repeated_row", 1), ("patients", "PAT-2", "conflicting_key", 2),
        ("patients", None, "null_key", 1), ("encounters", "ENC-3", "orphan", 1), ("encounters", "ENC-4", "orphan", 1),
        ("claims", "CLM-3", "orphan", 1), ("referrals", "REF-2", "orphan", 1),
        ("patient_profile_history", "PAT-2", "orphan", 1)}
    kept = spark.read.parquet(f"{scratch}/q/encounters/outcome=accepted")
    assert {r.encounter_id for r in kept.collect()} == {"ENC-1", "ENC-2"}


def test_late_profile_changes_restate_visits(spark):
    t = clean_tables(spark)
    feed = spark.createDataFrame(
        [("CHG-1", "PAT-1", D(2026, 1, 15), 1, "Austin", "TX", None, "PAY-002", T(2026, 8, 11))],
        "change_id string, patient_id string, change_date date, sequence_no int, city string, state string, "
        "preferred_language string, payer_id string, received_at timestamp_ntz")
    rows = profiles.visits_restated_by_profile_changes(t["encounters"], t["patient_profile_history"], feed).collect()
    assert [(r.encounter_id, r.encounter_date, r.preferred_language, r.payer_id, r.previous_profiles) for r in rows] == [
        ("ENC-2", dt.date(2026, 2, 1), None, "PAY-002", 1)]


def test_quarantine_with_long_key_lists(spark, scratch, monkeypatch):
    monkeypatch.setattr(quarantine, "BROADCAST_KEYS", -1)  # every list counts as long
    test_rejections_spread_to_dependent_rows(spark, scratch)
