"""Time travel: as-of views, strict lookups, claims as known, SCD2 merge laws."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import D, T, clean_tables, frame, money
from caregrid.operators.temporal import add_periods, long_histories, point_in_time_join
from caregrid.plans import profiles
from caregrid.plans.warehouse import Warehouse


def test_claims_as_of_rolls_back_later_payments(spark):
    claims = frame(spark, "claims", [
        ("C1", "E1", "P", "PAY", T(2026, 6, 1), T(2026, 7, 5), money(10), money(8), money(8), "PAID"),
        ("C2", "E1", "P", "PAY", T(2026, 7, 1), None, money(10), money(8), money(0), "pending"),
        ("C3", "E2", "P", "PAY", T(2026, 6, 30, 23, 59), T(2026, 6, 1), money(5), money(5), money(5), "paid")])
    rows = {r.claim_id: r for r in profiles.claims_as_of(claims, dt.date(2026, 6, 30)).collect()}
    assert set(rows) == {"C1", "C3"}
    assert (rows["C1"].claim_status, rows["C1"].reimbursement_amount, rows["C1"].paid_at) == ("pending", money(0), None)
    assert rows["C3"].claim_status == "paid" and rows["C3"].paid_at == T(2026, 6, 1)


def test_strict_as_of_reports_gaps_and_overlaps(spark):
    t = clean_tables(spark)
    hist = t["patient_profile_history"].unionByName(frame(spark, "patient_profile_history", [
        ("PAT-2", "Dallas", "TX", "en", "PAY-002", D(2026, 2, 1), None, True)]))
    enc = t["encounters"].unionByName(frame(spark, "encounters", [
        ("ENC-9", None, "PRV-01", "CLN-001", "PAY-001", T(2026, 2, 1), None, 30, "x", "completed", None)]))
    wh = Warehouse({**t, "encounters": enc, "patient_profile_history": hist}, hot_key_rows=1, salts=3)
    got = {(r.encounter_id, r.matching_versions)
           for r in profiles.as_of_profile_violations(wh.stg("encounters"), wh.stg("patient_profile_history"),
                                                      hot_key_rows=1).collect()}
    assert got == {("ENC-3", 2), ("ENC-9", 0)}


def test_profile_as_of_counts_versions(spark):
    wh = Warehouse(clean_tables(spark))
    rows = profiles.patient_profile_as_of(wh.dim_patient, dt.date(2026, 1, 1)).collect()
    assert sorted((r.patient_id, r.preferred_language, r.matching_versions) for r in rows) == [
        ("PAT-1", "es", 1), ("PAT-2", "en", 1)]


ATTRS = ["city", "state", "preferred_language", "payer_id"]


def _feed(spark, rows):
    return frame(spark, "profile_change_feed", rows)


def _check_laws(rows):
    by = {}
    for r in rows:
        by.setdefault(r.patient_id, []).append(r)
    for versions in by.values():
        versions.sort(key=lambda r: r.effective_from)
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to == b.effective_from          # gap-free, no overlap
            assert [getattr(a, x) for x in ATTRS] != [getattr(b, x) for x in ATTRS]  # no no-op versions
        assert sum(v.is_current for v in versions) == 1 and versions[-1].effective_to is None


def test_scd2_late_same_day_and_noop_changes(spark):
    t = clean_tables(spark)
    feed = _feed(spark, [
        # late change splitting the first PAT-1 version
        ("CH-1", "PAT-1", D(2025, 6, 1), 1, "Round Rock", "TX", "en", "PAY-001", T(2026, 8, 11)),
        # two same-day changes: the higher sequence wins
        ("CH-2", "PAT-2", D(2026, 3, 1), 1, "Plano", "TX", "en", "PAY-002", T(2026, 8, 11)),
        ("CH-3", "PAT-2", D(2026, 3, 1), 2, "Frisco", "TX", "en", "PAY-002", T(2026, 8, 11)),
        ("CH-3", "PAT-2", D(2026, 3, 1), 2, "Frisco", "TX", "en", "PAY-002", T(2026, 8, 11)),  # repeated row
        # no-op change equal to the current attributes
        ("CH-4", "PAT-1", D(2026, 5, 1), 1, "Austin", "TX", "es", "PAY-002", T(2026, 8, 11)),
    ])
    out = profiles.scd2_apply_changes(t["patient_profile_history"], feed).collect()
    _check_laws(out)
    got = sorted((r.patient_id, r.effective_from, r.city) for r in out)
    assert got == [("PAT-1", D(2025, 1, 1), "Austin"), ("PAT-1", D(2025, 6, 1), "Round Rock"),
                   ("PAT-1", D(2026, 1, 1), "Austin"), ("PAT-2", D(2025, 1, 1), "Dallas"),
                   ("PAT-2", D(2026, 3, 1), "Frisco")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 3), st.sampled_from(["A", "B", None])),
                min_size=1, max_size=12))
def test_scd2_laws_hold_and_rerun_is_idempotent(spark, changes):
    t = clean_tables(spark)
    base = D(2025, 1, 1)
    feed = _feed(spark, [(f"CH-{i}", random.Random(i).choice(["PAT-1", "PAT-2"]), base + dt.timedelta(days=d * 20),
                          s, city, "TX", "en", "PAY-001", T(2026, 8, 11)) for i, (d, s, city) in enumerate(changes)])
    once = profiles.scd2_apply_changes(t["patient_profile_history"], feed)
    rows = once.collect()
    _check_laws(rows)
    twice = profiles.scd2_apply_changes(once, feed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_long_histories_match_brute_force_at_low_cost(spark):
    # Made-up versions: "a" changes daily, "b" overlaps all the time, "c" is short; some are open, empty or undated.
    rng, start = random.Random(5), D(2020, 1, 1)
    day = lambda n: None if n is None else start + dt.timedelta(days=n)
    spans = [("a", n, n + 1) for n in range(1_500)] + [("a", 1_500, None), ("a", 40, 900), ("a", 70, 70), ("a", 80, 60), ("a", None, 5)]
    spans += [("b", n, None if n % 2 else n + 700) for n in range(0, 400)] + [("c", 0, 100), ("c", 100, None), (None, 0, None)]
    seen = [(i, rng.choice("aaabcd"), rng.randrange(-50, 1_700)) for i in range(3_000)] + [(3_000, "a", None), (3_001, None, 5)]
    versions = spark.createDataFrame([(k, day(a), day(b), i) for i, (k, a, b) in enumerate(spans)],
                                     "who string, effective_from date, effective_to date, version int")
    facts = spark.createDataFrame([(i, k, day(n)) for i, k, n in seen], "id int, who string, day date")
    expected = sorted((i, v) for i, k, n in seen for v, (key, a, b) in enumerate(spans)
                      if None not in (k, n, a) and k == key and a <= n and (b is None or n < b))
    for hot in (None, 500):
        inner = point_in_time_join(facts, versions, "who", "day", hot_key_rows=hot, long_history=100)
        assert sorted(inner.columns) == ["day", "effective_from", "effective_to", "id", "version", "who"]
        assert sorted((r.id, r.version) for r in inner.collect()) == expected
    left = point_in_time_join(facts, versions, "who", "day", how="left", long_history=100)
    matched = {i for i, _ in expected}
    assert {r.id for r in left.where("version IS NULL").collect()} == {i for i, *_ in seen} - matched

    long = long_histories(versions, "who", "effective_from", "effective_to", 100)
    assert {r.who for r in long.collect()} == {"a", "b"}
    f, v = add_periods(facts, versions, "who", "day", "effective_from", "effective_to", long)
    assert v.count() < 6 * len(spans)
    compared = f.join(v, ["who", "_period"]).groupBy("who").count().collect()
    daily = {r.who: r["count"] for r in compared}["a"]
    assert daily < 4 * sum(k == "a" for _, k, _ in seen)  # against 1,505 versions for every fact
